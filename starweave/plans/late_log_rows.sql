SELECT file_name, file_day, count(*) AS rows,
       count(*) FILTER (WHERE day < file_day) AS late,
       count(*) FILTER (WHERE day > file_day) AS early
FROM (SELECT file_name,
             TRY_CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})-events\.json$', 1) AS DATE) AS file_day,
             CAST(make_timestamp(((ts - (((ts % 1000) + 1000) % 1000)) // 1000) * 1000000) AS DATE) AS day
      FROM listen_log) r
GROUP BY file_name, file_day
