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
SELECT airline, i94yr, i94mon, CAST(sum(n) AS BIGINT) AS arrivals,
       first(i94port ORDER BY n DESC, i94port) AS busiest_port,
       max(n) / sum(n) AS share
FROM (SELECT airline, i94yr, i94mon, i94port, count(*) AS n FROM clean GROUP BY ALL)
GROUP BY airline, i94yr, i94mon
