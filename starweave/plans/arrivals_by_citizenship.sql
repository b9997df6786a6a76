WITH ports AS (
    SELECT line_no AS ordinal,
           regexp_extract(line, '^''([^'']*)''[ \t]*=[ \t]*''((?:[^'']|'''')*)''$', 1) AS code,
           regexp_replace(replace(regexp_extract(line, '^''([^'']*)''[ \t]*=[ \t]*''((?:[^'']|'''')*)''$', 2), '''''', ''''), '^\s+|\s+$', '', 'g') AS label
    FROM label_lines
    WHERE file = 'port_list' AND regexp_matches(line, '^''([^'']*)''[ \t]*=[ \t]*''((?:[^'']|'''')*)''$')
),
clean AS (
    SELECT * FROM arrivals WHERE i94port IN (SELECT code FROM ports)
),
sas_lines AS (
    SELECT line_no, regexp_replace(line, '\r+$', '') AS text
    FROM label_lines WHERE file = 'sas_labels'
),
sas_depth AS (
    SELECT line_no, text,
           coalesce(sum((length(text) - length(replace(text, '/*', ''))) // 2
                        - (length(text) - length(replace(text, '*/', ''))) // 2)
                    OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0
               AS open_before
    FROM sas_lines
),
sas_text AS (
    SELECT line_no,
           regexp_replace(regexp_replace(
               CASE WHEN open_before
                    THEN CASE WHEN contains(text, '*/') THEN regexp_replace(text, '^.*?\*/', '') ELSE '' END
                    ELSE text END,
               '/\*.*?\*/', '', 'g'), '/\*.*$', '') AS t
    FROM sas_depth
),
sas_format AS (
    SELECT line_no, t,
           last_value(CASE WHEN regexp_matches(t, '^\s*value\s+(\S+)')
                           THEN regexp_extract(t, '^\s*value\s+(\S+)', 1) END IGNORE NULLS)
               OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS format
    FROM sas_text
),
sas_codes AS (
    SELECT format, line_no AS ordinal,
           CASE WHEN regexp_matches(t, '^\s*''([^'']*)''\s*=\s*''((?:[^'']|'''')*)''') THEN regexp_extract(t, '^\s*''([^'']*)''\s*=\s*''((?:[^'']|'''')*)''', 1)
                ELSE regexp_extract(t, '^\s*(\d+)\s*=\s*''((?:[^'']|'''')*)''', 1) END AS code,
           regexp_replace(replace(CASE WHEN regexp_matches(t, '^\s*''([^'']*)''\s*=\s*''((?:[^'']|'''')*)''') THEN regexp_extract(t, '^\s*''([^'']*)''\s*=\s*''((?:[^'']|'''')*)''', 2) ELSE regexp_extract(t, '^\s*(\d+)\s*=\s*''((?:[^'']|'''')*)''', 2) END, '''''', ''''), '^\s+|\s+$', '', 'g') AS label
    FROM sas_format
    WHERE regexp_matches(t, '^\s*''([^'']*)''\s*=\s*''((?:[^'']|'''')*)''') OR regexp_matches(t, '^\s*(\d+)\s*=\s*''((?:[^'']|'''')*)''')
),
codes AS (
    SELECT format, ordinal, code, label,
           NOT (starts_with(label, 'INVALID') OR starts_with(label, 'Collapsed')
                OR starts_with(label, 'No PORT') OR starts_with(label, 'No Country')
                OR code IN ('XXX', '888', 'UNK')) AS is_valid
    FROM sas_codes
),
lookup AS (
    SELECT format, code, arg_min(label, ordinal) AS label, arg_min(is_valid, ordinal) AS is_valid
    FROM codes GROUP BY format, code
)
SELECT c.i94cit, l.label AS country, l.is_valid, c.arrivals
FROM (SELECT i94cit, count(*) AS arrivals FROM clean GROUP BY i94cit) c
LEFT JOIN lookup l ON l.format = 'i94cntyl' AND l.code = CASE WHEN NOT isnan(c.i94cit) AND c.i94cit = floor(c.i94cit) THEN CAST(TRY_CAST(c.i94cit AS BIGINT) AS VARCHAR) END
