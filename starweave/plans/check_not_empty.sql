SELECT 'listen_log' AS table_name, 'not_empty' AS check_name, '*' AS column_name, count(*) AS observed, count(*) > 0 AS passed FROM listen_log
UNION ALL
SELECT 'song_files' AS table_name, 'not_empty' AS check_name, '*' AS column_name, count(*) AS observed, count(*) > 0 AS passed FROM song_files
UNION ALL
SELECT 'arrivals' AS table_name, 'not_empty' AS check_name, '*' AS column_name, count(*) AS observed, count(*) > 0 AS passed FROM arrivals
UNION ALL
SELECT 'city_temps' AS table_name, 'not_empty' AS check_name, '*' AS column_name, count(*) AS observed, count(*) > 0 AS passed FROM city_temps
UNION ALL
SELECT 'label_lines' AS table_name, 'not_empty' AS check_name, '*' AS column_name, count(*) AS observed, count(*) > 0 AS passed FROM label_lines
