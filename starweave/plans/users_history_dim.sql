WITH plays AS (
    SELECT CAST(CASE WHEN NOT regexp_full_match(userId, '\s*') THEN userId END AS INTEGER) AS userid,
           ts, level, firstName, lastName, gender
    FROM listen_log WHERE page = 'NextSong'
),
moments AS (
    SELECT * FROM plays WHERE userid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY userid, ts ORDER BY level DESC NULLS LAST, firstName DESC NULLS LAST,
                               lastName DESC NULLS LAST, gender DESC NULLS LAST) = 1
),
marked AS (
    SELECT *, lag(level) OVER w IS DISTINCT FROM level OR row_number() OVER w = 1 AS starts
    FROM moments WINDOW w AS (PARTITION BY userid ORDER BY ts)
),
numbered AS (
    SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY userid ORDER BY ts) AS period FROM marked
),
periods AS (
    SELECT userid, period, min(ts) AS from_ts,
           max_by(struct_pack(f := firstName, l := lastName, g := gender, v := level), ts) AS p
    FROM numbered GROUP BY userid, period
)
SELECT userid, p.f AS first_name, p.l AS last_name, p.g AS gender, p.v AS level, from_ts,
       lead(from_ts) OVER (PARTITION BY userid ORDER BY from_ts) AS to_ts
FROM periods
