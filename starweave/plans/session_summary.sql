SELECT sessionId, userId, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       min(ts) AS first_ts, max(ts) AS last_ts, (max(ts) - min(ts)) // 1000 AS seconds
FROM (SELECT DISTINCT * FROM listen_log) d
GROUP BY sessionId, userId
