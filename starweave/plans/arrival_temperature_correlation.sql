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
links AS (
    SELECT c.City, arg_min(p.code, p.ordinal) AS i94port
    FROM (SELECT DISTINCT City FROM clean_weather WHERE City IS NOT NULL) c
    LEFT JOIN ports p ON length(c.City) > 0 AND contains(lower(p.label), lower(c.City))
    GROUP BY c.City
),
weather AS (
    SELECT l.i94port, w.AverageTemperature, w.City, w.Country, w.Latitude, w.Longitude
    FROM clean_weather w JOIN links l ON w.City = l.City
    WHERE l.i94port IS NOT NULL
),
per_port AS (
    SELECT a.i94port, CAST(a.n AS DOUBLE) AS arrivals, t.temperature
    FROM (SELECT i94port, count(*) AS n FROM clean GROUP BY i94port) a
    JOIN (SELECT i94port, avg(TRY_CAST(AverageTemperature AS DOUBLE)) AS temperature
          FROM weather GROUP BY i94port) t ON a.i94port = t.i94port
), stats AS (
    SELECT count(*) AS ports, covar_samp(arrivals, temperature) AS cov,
           stddev_samp(arrivals) * stddev_samp(temperature) AS spread
    FROM per_port
)
SELECT ports, CASE WHEN ports >= 2 AND spread IS NOT NULL AND spread <> 0 THEN cov / spread END AS r
FROM stats
