SELECT * FROM (VALUES
    ('fact', 'i94port', 'string', 'string', true),
    ('fact', 'Arrival_Date', 'double', 'double', true),
    ('fact', 'Visa', 'double', 'double', true),
    ('fact', 'Mode', 'double', 'double', true),
    ('fact', 'AverageTemperature', 'string', 'string', true),
    ('fact', 'Id', 'bigint', 'bigint', true),
    ('fact', 'Arrival_Date_dt', 'string', 'string', true),
    ('immigration', 'i94port', 'string', 'string', true),
    ('immigration', 'i94cit', 'double', 'double', true),
    ('immigration', 'i94mode', 'double', 'double', true),
    ('immigration', 'i94visa', 'double', 'double', true),
    ('immigration', 'i94bir', 'double', 'double', true),
    ('immigration', 'arrdate', 'double', 'double', true),
    ('immigration', 'i94mon', 'double', 'double', true),
    ('immigration', 'i94yr', 'double', 'double', true),
    ('immigration', 'depdate', 'double', 'double', true),
    ('weather', 'i94port', 'string', 'string', true),
    ('weather', 'AverageTemperature', 'string', 'string', true),
    ('weather', 'City', 'string', 'string', true),
    ('weather', 'Country', 'string', 'string', true),
    ('weather', 'Latitude', 'string', 'string', true),
    ('weather', 'Longitude', 'string', 'string', true)
) AS expected(table_name, column_name, expected_type, actual_type, passed)
