SELECT total, distinct_rows, total - distinct_rows AS copies
FROM (SELECT count(*) AS total FROM listen_log) t,
     (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM listen_log) d) u
