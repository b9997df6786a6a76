WITH ports AS (
    SELECT line_no AS ordinal,
           regexp_extract(line, '^''([^'']*)''[ \t]*=[ \t]*''((?:[^'']|'''')*)''$', 1) AS code,
           regexp_replace(replace(regexp_extract(line, '^''([^'']*)''[ \t]*=[ \t]*''((?:[^'']|'''')*)''$', 2), '''''', ''''), '^\s+|\s+$', '', 'g') AS label
    FROM label_lines
    WHERE file = 'port_list' AND regexp_matches(line, '^''([^'']*)''[ \t]*=[ \t]*''((?:[^'']|'''')*)''$')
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
filed AS (
    SELECT *, i94port IN (SELECT code FROM ports) AS listed,
           CASE WHEN regexp_full_match(dtadfile, '\d{8}')
                THEN CAST(date_trunc('week', try_strptime(dtadfile, '%Y%m%d')) AS DATE) END AS week_start
    FROM arrivals
),
first_seen AS (
    SELECT min(coalesce(week_start, DATE '0001-01-01')) AS week
    FROM filed JOIN weather USING (i94port) WHERE listed
    GROUP BY i94port, arrdate, i94visa, i94mode, AverageTemperature
),
batches AS (
    SELECT week_start, count(*) AS arrivals, count(*) FILTER (listed) AS cleaned FROM filed GROUP BY week_start
)
SELECT week_start, arrivals, cleaned,
       (SELECT count(*) FROM first_seen WHERE week = coalesce(week_start, DATE '0001-01-01')) AS fact_added,
       (SELECT count(*) FROM first_seen WHERE week <= coalesce(week_start, DATE '0001-01-01')) AS fact_rows
FROM batches
