WITH plays AS (
    SELECT song, artist, length, level, location, userAgent, ts,
           firstName, lastName, gender,
           make_timestamp(((ts - (((ts % 1000) + 1000) % 1000)) // 1000) * 1000000) AS start_time,
           CASE WHEN regexp_full_match(userId, '\s*') THEN NULL ELSE CAST(userId AS INTEGER) END AS userid,
           CAST(sessionId AS INTEGER) AS sessionid
    FROM listen_log WHERE page = 'NextSong'
),
ranked AS (
    SELECT userid, firstName AS first_name, lastName AS last_name, gender, level,
           row_number() OVER (PARTITION BY userid
                              ORDER BY ts DESC NULLS LAST, level DESC NULLS LAST,
                                       firstName DESC NULLS LAST, lastName DESC NULLS LAST,
                                       gender DESC NULLS LAST) AS rn
    FROM plays WHERE userid IS NOT NULL
)
SELECT userid, first_name, last_name, gender, level FROM ranked WHERE rn = 1
