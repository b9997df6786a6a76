SELECT table_name, check_name, column_name, observed, observed = 0 AS passed FROM (
SELECT 'arrivals' AS table_name, 'not_missing' AS check_name, 'cicid' AS column_name, count(*) FILTER (WHERE cicid IS NULL OR isnan(cicid)) AS observed FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'not_missing' AS check_name, 'i94port' AS column_name, count(*) FILTER (WHERE i94port IS NULL OR i94port = 'NaN') AS observed FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'not_missing' AS check_name, 'arrdate' AS column_name, count(*) FILTER (WHERE arrdate IS NULL OR isnan(arrdate)) AS observed FROM arrivals
UNION ALL
SELECT 'city_temps' AS table_name, 'not_missing' AS check_name, 'City' AS column_name, count(*) FILTER (WHERE City IS NULL OR City = 'NaN') AS observed FROM city_temps
UNION ALL
SELECT 'city_temps' AS table_name, 'not_missing' AS check_name, 'AverageTemperature' AS column_name, count(*) FILTER (WHERE AverageTemperature IS NULL OR AverageTemperature = 'NaN') AS observed FROM city_temps
UNION ALL
SELECT 'listen_log' AS table_name, 'not_missing' AS check_name, 'ts' AS column_name, count(*) FILTER (WHERE ts IS NULL) AS observed FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'not_missing' AS check_name, 'sessionId' AS column_name, count(*) FILTER (WHERE sessionId IS NULL) AS observed FROM listen_log
)
