SELECT code, observed, observed = 0 AS passed FROM (
SELECT 'XXX' AS code, count(*) FILTER (WHERE i94port = 'XXX') AS observed FROM arrivals
UNION ALL
SELECT 'UNK' AS code, count(*) FILTER (WHERE i94port = 'UNK') AS observed FROM arrivals
)
