SELECT artist, auth, firstName AS firstname, gender, CAST(itemInSession AS INTEGER) AS iteminsession,
       lastName AS lastname, TRY_CAST(round(length) AS DECIMAL(18,0)) AS length, level, location, method, page,
       TRY_CAST(round(registration) AS DECIMAL(18,0)) AS registration, CAST(sessionId AS INTEGER) AS sessionid,
       song, CAST(status AS INTEGER) AS status, ts, userAgent AS useragent,
       CASE WHEN regexp_full_match(userId, '\s*') THEN NULL ELSE CAST(userId AS INTEGER) END AS userid
FROM listen_log
