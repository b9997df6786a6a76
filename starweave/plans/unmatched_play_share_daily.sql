WITH plays AS (
    SELECT song, artist, length, level, location, userAgent, ts,
           firstName, lastName, gender,
           make_timestamp(((ts - (((ts % 1000) + 1000) % 1000)) // 1000) * 1000000) AS start_time,
           CASE WHEN regexp_full_match(userId, '\s*') THEN NULL ELSE CAST(userId AS INTEGER) END AS userid,
           CAST(sessionId AS INTEGER) AS sessionid
    FROM listen_log WHERE page = 'NextSong'
),
keys AS (SELECT DISTINCT title, artist_name, duration FROM song_files),
marked AS (
    SELECT CAST(p.start_time AS DATE) AS day, k.title IS NULL AS unmatched
    FROM plays p LEFT JOIN keys k ON k.title = p.song AND k.artist_name = p.artist AND k.duration = p.length
)
SELECT day, count(*) AS plays, count(*) FILTER (WHERE unmatched) AS unmatched,
       CAST(count(*) FILTER (WHERE unmatched) AS DOUBLE) / count(*) AS share
FROM marked GROUP BY day
