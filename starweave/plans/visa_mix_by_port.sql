WITH ports AS (
    SELECT line_no AS ordinal,
           regexp_extract(line, '^''([^'']*)''[ \t]*=[ \t]*''((?:[^'']|'''')*)''$', 1) AS code,
           regexp_replace(replace(regexp_extract(line, '^''([^'']*)''[ \t]*=[ \t]*''((?:[^'']|'''')*)''$', 2), '''''', ''''), '^\s+|\s+$', '', 'g') AS label
    FROM label_lines
    WHERE file = 'port_list' AND regexp_matches(line, '^''([^'']*)''[ \t]*=[ \t]*''((?:[^'']|'''')*)''$')
),
clean AS (
    SELECT * FROM arrivals WHERE i94port IN (SELECT code FROM ports)
)
SELECT i94port,
       count(*) FILTER (WHERE i94visa = 1) AS business,
       count(*) FILTER (WHERE i94visa = 2) AS pleasure,
       count(*) FILTER (WHERE i94visa = 3) AS student,
       count(*) FILTER (WHERE i94visa IS NULL OR i94visa NOT IN (1, 2, 3)) AS other,
       count(*) AS total
FROM clean GROUP BY i94port
