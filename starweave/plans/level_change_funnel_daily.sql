WITH plays AS (
    SELECT song, artist, length, level, location, userAgent, ts,
           firstName, lastName, gender,
           make_timestamp(((ts - (((ts % 1000) + 1000) % 1000)) // 1000) * 1000000) AS start_time,
           CASE WHEN regexp_full_match(userId, '\s*') THEN NULL ELSE CAST(userId AS INTEGER) END AS userid,
           CAST(sessionId AS INTEGER) AS sessionid
    FROM listen_log WHERE page = 'NextSong'
),
days AS (
    SELECT userid, CAST(start_time AS DATE) AS day,
           arg_min(level, epoch_us(start_time) * 2 + CASE WHEN level = 'paid' THEN 1 ELSE 0 END) AS first_level,
           arg_max(level, epoch_us(start_time) * 2 + CASE WHEN level = 'paid' THEN 1 ELSE 0 END) AS last_level,
           count(*) FILTER (WHERE level = 'free') AS n_free,
           count(*) FILTER (WHERE level = 'paid') AS n_paid
    FROM plays WHERE userid IS NOT NULL AND level IN ('free', 'paid')
    GROUP BY userid, CAST(start_time AS DATE)
), marked AS (
    SELECT *, lag(last_level) OVER (PARTITION BY userid ORDER BY day) AS previous FROM days
)
SELECT day, count(*) FILTER (WHERE n_free > 0) AS free_users,
       count(*) FILTER (WHERE n_paid > 0) AS paid_users,
       count(*) FILTER (WHERE (n_free > 0 AND n_paid > 0) OR (previous IS NOT NULL AND previous <> first_level)) AS switched_users
FROM marked GROUP BY day
