WITH plays AS (
    SELECT song, artist, length, level, location, userAgent, ts,
           firstName, lastName, gender,
           make_timestamp(((ts - (((ts % 1000) + 1000) % 1000)) // 1000) * 1000000) AS start_time,
           CASE WHEN regexp_full_match(userId, '\s*') THEN NULL ELSE CAST(userId AS INTEGER) END AS userid,
           CAST(sessionId AS INTEGER) AS sessionid
    FROM listen_log WHERE page = 'NextSong'
),
weeks AS (
    SELECT DISTINCT userid, CAST(date_trunc('week', start_time) AS DATE) AS week
    FROM plays WHERE userid IS NOT NULL
), firsts AS (SELECT userid, min(week) AS cohort_week FROM weeks GROUP BY userid),
active AS (
    SELECT f.cohort_week, CAST((w.week - f.cohort_week) / 7 AS INTEGER) AS weeks_since,
           count(*) AS active_users
    FROM weeks w JOIN firsts f ON w.userid = f.userid
    GROUP BY 1, 2
)
SELECT cohort_week, weeks_since, active_users,
       max(CASE WHEN weeks_since = 0 THEN active_users END) OVER (PARTITION BY cohort_week) AS cohort_users,
       active_users / max(CASE WHEN weeks_since = 0 THEN active_users END) OVER (PARTITION BY cohort_week) AS retention
FROM active
