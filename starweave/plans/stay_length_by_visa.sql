WITH ports AS (
    SELECT line_no AS ordinal,
           regexp_extract(line, '^''([^'']*)''[ \t]*=[ \t]*''((?:[^'']|'''')*)''$', 1) AS code,
           regexp_replace(replace(regexp_extract(line, '^''([^'']*)''[ \t]*=[ \t]*''((?:[^'']|'''')*)''$', 2), '''''', ''''), '^\s+|\s+$', '', 'g') AS label
    FROM label_lines
    WHERE file = 'port_list' AND regexp_matches(line, '^''([^'']*)''[ \t]*=[ \t]*''((?:[^'']|'''')*)''$')
),
clean AS (
    SELECT * FROM arrivals WHERE i94port IN (SELECT code FROM ports)
)
SELECT i94visa, count(*) AS stays, avg(depdate - arrdate) AS mean_days, max(depdate - arrdate) AS max_days
FROM clean
WHERE arrdate IS NOT NULL AND depdate IS NOT NULL AND NOT isnan(arrdate) AND NOT isnan(depdate)
  AND depdate >= arrdate
GROUP BY i94visa
