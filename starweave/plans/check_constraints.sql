WITH plays AS (
    SELECT song, artist, length, level, location, userAgent, ts,
           firstName, lastName, gender,
           make_timestamp(((ts - (((ts % 1000) + 1000) % 1000)) // 1000) * 1000000) AS start_time,
           CASE WHEN regexp_full_match(userId, '\s*') THEN NULL ELSE CAST(userId AS INTEGER) END AS userid,
           CAST(sessionId AS INTEGER) AS sessionid
    FROM listen_log WHERE page = 'NextSong'
),
fact AS (
    SELECT md5(CAST(p.sessionid AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS playid,
           p.start_time, p.userid, p.level, s.song_id AS songid, s.artist_id AS artistid,
           p.sessionid, p.location, p.userAgent AS user_agent
    FROM plays p LEFT JOIN song_files s
      ON s.title = p.song AND s.artist_name = p.artist AND TRY_CAST(round(s.duration) AS DECIMAL(18,0)) = TRY_CAST(round(p.length) AS DECIMAL(18,0))
),
times AS (SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM fact),
users AS (SELECT DISTINCT userid, firstName, lastName, gender, level FROM plays),
songs AS (SELECT DISTINCT song_id AS songid, title, artist_id, CAST(year AS INTEGER) AS year, duration FROM song_files),
artists AS (SELECT DISTINCT artist_id AS artistid, artist_name, artist_location, artist_latitude, artist_longitude FROM song_files),
results AS (
    SELECT 'songplays' AS table_name, 'unique_key' AS check_name, 'playid' AS column_name,
           (SELECT count(*) FROM (SELECT playid FROM fact WHERE playid IS NOT NULL GROUP BY playid HAVING count(*) > 1)) AS observed
    UNION ALL SELECT 'users', 'unique_key', 'userid',
           (SELECT count(*) FROM (SELECT userid FROM users WHERE userid IS NOT NULL GROUP BY userid HAVING count(*) > 1))
    UNION ALL SELECT 'songs', 'unique_key', 'songid',
           (SELECT count(*) FROM (SELECT songid FROM songs WHERE songid IS NOT NULL GROUP BY songid HAVING count(*) > 1))
    UNION ALL SELECT 'time', 'unique_key', 'start_time',
           (SELECT count(*) FROM (SELECT start_time FROM times WHERE start_time IS NOT NULL GROUP BY start_time HAVING count(*) > 1))
    UNION ALL SELECT 'songplays', 'not_null', 'playid', (SELECT count(*) FILTER (WHERE playid IS NULL) FROM fact)
    UNION ALL SELECT 'songplays', 'not_null', 'start_time', (SELECT count(*) FILTER (WHERE start_time IS NULL) FROM fact)
    UNION ALL SELECT 'songplays', 'not_null', 'userid', (SELECT count(*) FILTER (WHERE userid IS NULL) FROM fact)
    UNION ALL SELECT 'users', 'not_null', 'userid', (SELECT count(*) FILTER (WHERE userid IS NULL) FROM users)
    UNION ALL SELECT 'songs', 'not_null', 'songid', (SELECT count(*) FILTER (WHERE songid IS NULL) FROM songs)
    UNION ALL SELECT 'artists', 'not_null', 'artistid', (SELECT count(*) FILTER (WHERE artistid IS NULL) FROM artists)
    UNION ALL SELECT 'time', 'not_null', 'start_time', (SELECT count(*) FILTER (WHERE start_time IS NULL) FROM times)
)
SELECT table_name, check_name, column_name, observed, observed = 0 AS passed FROM results
