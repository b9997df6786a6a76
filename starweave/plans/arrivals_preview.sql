SELECT cicid, i94port, arrdate, i94mode, i94visa
FROM arrivals
ORDER BY cicid NULLS FIRST, i94port NULLS FIRST, arrdate NULLS FIRST, i94mode NULLS FIRST, i94visa NULLS FIRST
LIMIT 100
