SELECT DISTINCT song_id AS songid, title, artist_id AS artistid, CAST(year AS INTEGER) AS year, duration
FROM song_files
