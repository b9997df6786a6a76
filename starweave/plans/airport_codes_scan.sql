SELECT * FROM airport_codes
