WITH ports AS (
    SELECT line_no AS ordinal,
           regexp_extract(line, '^''([^'']*)''[ \t]*=[ \t]*''((?:[^'']|'''')*)''$', 1) AS code,
           regexp_replace(replace(regexp_extract(line, '^''([^'']*)''[ \t]*=[ \t]*''((?:[^'']|'''')*)''$', 2), '''''', ''''), '^\s+|\s+$', '', 'g') AS label
    FROM label_lines
    WHERE file = 'port_list' AND regexp_matches(line, '^''([^'']*)''[ \t]*=[ \t]*''((?:[^'']|'''')*)''$')
),
clean AS (
    SELECT * FROM arrivals WHERE i94port IN (SELECT code FROM ports)
),
links AS (
    SELECT c.City, arg_min(p.code, p.ordinal) AS i94port
    FROM (SELECT DISTINCT City FROM city_temps WHERE length(City) > 0) c
    JOIN ports p ON contains(lower(p.label), lower(c.City))
    GROUP BY c.City
),
usual AS (
    SELECT l.i94port, month(TRY_CAST(dt AS DATE)) AS i94mon, count(*) AS readings,
           avg(TRY_CAST(AverageTemperature AS DOUBLE)) AS temperature
    FROM (SELECT DISTINCT * FROM city_temps) JOIN links l USING (City)
    WHERE isfinite(TRY_CAST(AverageTemperature AS DOUBLE)) AND regexp_full_match(dt, '\d{4}-\d\d-\d\d')
      AND TRY_CAST(dt AS DATE) IS NOT NULL
    GROUP BY ALL
)
SELECT i94port, i94yr, c.i94mon, count(*) AS arrivals, any_value(readings) AS readings,
       any_value(temperature) AS temperature
FROM clean c JOIN usual u USING (i94port, i94mon) GROUP BY i94port, i94yr, c.i94mon
