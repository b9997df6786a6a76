WITH sas_lines AS (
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
SELECT a.cicid,
       port.label AS port_label, cit.label AS citizenship_label, res.label AS residence_label,
       mode.label AS mode_label, coalesce(st.label, other.label) AS state_label,
       CASE a.i94visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' END AS visa_label
FROM arrivals a
LEFT JOIN lookup port ON port.format = '$i94prtl' AND port.code = a.i94port
LEFT JOIN lookup cit ON cit.format = 'i94cntyl' AND cit.code = CASE WHEN NOT isnan(a.i94cit) AND a.i94cit = floor(a.i94cit) THEN CAST(TRY_CAST(a.i94cit AS BIGINT) AS VARCHAR) END
LEFT JOIN lookup res ON res.format = 'i94cntyl' AND res.code = CASE WHEN NOT isnan(a.i94res) AND a.i94res = floor(a.i94res) THEN CAST(TRY_CAST(a.i94res AS BIGINT) AS VARCHAR) END
LEFT JOIN lookup mode ON mode.format = 'i94model' AND mode.code = CASE WHEN NOT isnan(a.i94mode) AND a.i94mode = floor(a.i94mode) THEN CAST(TRY_CAST(a.i94mode AS BIGINT) AS VARCHAR) END
LEFT JOIN lookup st ON st.format = 'i94addrl' AND st.code = a.i94addr
LEFT JOIN lookup other ON other.format = 'i94addrl' AND other.code = '99'
