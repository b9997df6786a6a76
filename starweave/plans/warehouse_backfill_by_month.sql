WITH staged AS (
    SELECT regexp_extract(file_name, '^log_data/(\d{4})/(\d{2})/', 1) AS y,
           regexp_extract(file_name, '^log_data/(\d{4})/(\d{2})/', 2) AS m,
           page, song, artist, length, ts, userId, sessionId
    FROM listen_log WHERE regexp_matches(file_name, '^log_data/\d{4}/\d{2}/')
),
plays AS (
    SELECT y || m AS ym, make_timestamp(((ts - (((ts % 1000) + 1000) % 1000)) // 1000) * 1000000) AS start_time, song, artist, length
    FROM staged WHERE page = 'NextSong'
),
fact AS (
    SELECT p.ym FROM plays p LEFT JOIN song_files s
      ON s.title = p.song AND s.artist_name = p.artist
     AND TRY_CAST(round(s.duration) AS DECIMAL(18,0)) = TRY_CAST(round(p.length) AS DECIMAL(18,0))
),
months AS (SELECT y, m, y || m AS ym, count(*) AS staged_rows FROM staged GROUP BY y, m)
SELECT CAST(mo.y AS INTEGER) AS slice_year, CAST(mo.m AS INTEGER) AS slice_month, mo.staged_rows,
       (SELECT count(*) FROM staged s WHERE s.y || s.m <= mo.ym) AS total_staged,
       (SELECT count(*) FROM fact f WHERE f.ym <= mo.ym) AS songplays_rows
FROM months mo
