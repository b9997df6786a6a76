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
SELECT c.i94port, c.i94yr, c.i94mon, l.label, c.arrivals
FROM (SELECT i94port, i94yr, i94mon, count(*) AS arrivals FROM clean GROUP BY ALL) c
LEFT JOIN (SELECT code, arg_min(label, ordinal) AS label FROM ports GROUP BY code) l ON l.code = c.i94port
