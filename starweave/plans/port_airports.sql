WITH ports AS (
    SELECT line_no AS ordinal,
           regexp_extract(line, '^''([^'']*)''[ \t]*=[ \t]*''((?:[^'']|'''')*)''$', 1) AS code,
           regexp_replace(replace(regexp_extract(line, '^''([^'']*)''[ \t]*=[ \t]*''((?:[^'']|'''')*)''$', 2), '''''', ''''), '^\s+|\s+$', '', 'g') AS label
    FROM label_lines
    WHERE file = 'port_list' AND regexp_matches(line, '^''([^'']*)''[ \t]*=[ \t]*''((?:[^'']|'''')*)''$')
)
SELECT p.code AS i94port, upper(trim(regexp_extract(p.label, '^([^,]*)', 1))) AS city,
       a.ident, a.name, a.type, a.iata_code, a.iso_country, a.iso_region,
       TRY_CAST(trim(split_part(a.coordinates, ',', 1)) AS DOUBLE) AS longitude,
       TRY_CAST(trim(split_part(a.coordinates, ',', 2)) AS DOUBLE) AS latitude
FROM ports p JOIN airport_codes a
  ON upper(trim(a.municipality)) = upper(trim(regexp_extract(p.label, '^([^,]*)', 1)))
