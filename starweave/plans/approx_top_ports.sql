SELECT i94port, count(*) AS est_rows, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM arrivals) AS share
FROM arrivals WHERE i94port IS NOT NULL
GROUP BY i94port
HAVING count(*) >= 0.01 * (SELECT count(*) FROM arrivals)
