WITH heard AS (
    SELECT DISTINCT l.sessionId, CASE WHEN NOT regexp_full_match(l.userId, '\s*') THEN CAST(l.userId AS INTEGER) END AS userid,
           s.song_id
    FROM listen_log l JOIN song_files s ON s.title = l.song AND s.artist_name = l.artist AND s.duration = l.length
    WHERE l.page = 'NextSong'
),
pairs AS (
    SELECT a.song_id AS songid, b.song_id AS other_songid, count(*) AS sessions
    FROM heard a JOIN heard b ON a.sessionId = b.sessionId AND a.userid IS NOT DISTINCT FROM b.userid
                                 AND a.song_id <> b.song_id
    GROUP BY ALL
)
SELECT songid, CAST(row_number() OVER (PARTITION BY songid ORDER BY sessions DESC, other_songid) AS INTEGER) AS rank,
       other_songid, sessions
FROM pairs QUALIFY rank <= 10
