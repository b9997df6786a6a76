SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id, artist_name,
       TRY_CAST(round(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude,
       TRY_CAST(round(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude,
       artist_location, song_id, title, TRY_CAST(round(duration) AS DECIMAL(18,0)) AS duration,
       CAST(year AS INTEGER) AS year
FROM song_files
