WITH plays AS (
    SELECT song, artist, length, level, location, userAgent, ts,
           firstName, lastName, gender,
           make_timestamp(((ts - (((ts % 1000) + 1000) % 1000)) // 1000) * 1000000) AS start_time,
           CASE WHEN regexp_full_match(userId, '\s*') THEN NULL ELSE CAST(userId AS INTEGER) END AS userid,
           CAST(sessionId AS INTEGER) AS sessionid
    FROM listen_log WHERE page = 'NextSong'
)
SELECT userid, first_free, first_paid, first_free < first_paid AS upgraded FROM (
    SELECT userid,
           min(start_time) FILTER (WHERE level = 'free') AS first_free,
           min(start_time) FILTER (WHERE level = 'paid') AS first_paid
    FROM plays WHERE userid IS NOT NULL AND level IN ('free', 'paid')
    GROUP BY userid
) WHERE first_free IS NOT NULL AND first_paid IS NOT NULL
