WITH ports AS (
    SELECT line_no AS ordinal,
           regexp_extract(line, '^''([^'']*)''[ \t]*=[ \t]*''((?:[^'']|'''')*)''$', 1) AS code,
           regexp_replace(replace(regexp_extract(line, '^''([^'']*)''[ \t]*=[ \t]*''((?:[^'']|'''')*)''$', 2), '''''', ''''), '^\s+|\s+$', '', 'g') AS label
    FROM label_lines
    WHERE file = 'port_list' AND regexp_matches(line, '^''([^'']*)''[ \t]*=[ \t]*''((?:[^'']|'''')*)''$')
),
links AS (
    SELECT c.City, arg_min(p.code, p.ordinal) AS i94port
    FROM (SELECT DISTINCT City FROM city_temps WHERE City IS NOT NULL) c
    LEFT JOIN ports p ON length(c.City) > 0 AND contains(lower(p.label), lower(c.City))
    GROUP BY c.City
)
SELECT City, i94port FROM links
