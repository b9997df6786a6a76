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
usable AS (
    SELECT * FROM city_temps
    WHERE AverageTemperature IS NOT NULL AND AverageTemperature <> 'NaN'
),
ranked_weather AS (
    SELECT *, row_number() OVER (
        PARTITION BY City, Country
        ORDER BY dt NULLS FIRST, AverageTemperature NULLS FIRST,
                 AverageTemperatureUncertainty NULLS FIRST, Latitude NULLS FIRST,
                 Longitude NULLS FIRST) AS rn
    FROM usable
),
clean_weather AS (
    SELECT dt, AverageTemperature, AverageTemperatureUncertainty, City, Country, Latitude, Longitude
    FROM ranked_weather WHERE rn = 1
),
counts AS (
    SELECT 'arrivals' AS table_name, (SELECT count(*) FROM arrivals) AS before, (SELECT count(*) FROM clean) AS after
    UNION ALL
    SELECT 'city_temps', (SELECT count(*) FROM city_temps), (SELECT count(*) FROM clean_weather)
)
SELECT table_name, before, after, before - after AS removed,
       CASE WHEN before = 0 THEN NULL ELSE CAST(after AS DOUBLE) / before END AS kept_share
FROM counts
