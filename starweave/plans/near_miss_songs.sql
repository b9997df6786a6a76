WITH played AS (
    SELECT song, artist, length, count(*) AS plays FROM listen_log WHERE page = 'NextSong' GROUP BY ALL
),
missed AS (
    SELECT * FROM played p WHERE NOT EXISTS (
        FROM song_files s WHERE s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length)
)
SELECT song, artist, length, plays, arg_min(song_id, (abs(duration - length), song_id)) AS songid,
       min(abs(duration - length)) AS seconds_off
FROM missed JOIN song_files ON lower(trim(title)) = lower(trim(song)) AND lower(trim(artist_name)) = lower(trim(artist))
                               AND abs(duration - length) < 1
GROUP BY song, artist, length, plays
