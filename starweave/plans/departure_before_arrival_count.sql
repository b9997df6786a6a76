SELECT count(*) FILTER (WHERE arrdate IS NOT NULL AND depdate IS NOT NULL AND NOT isnan(arrdate)
                        AND NOT isnan(depdate) AND depdate < arrdate) AS violations,
       count(*) AS rows
FROM arrivals
