SELECT song_id, count(*) AS files,
       count(DISTINCT (title, artist_id, artist_name, duration, year, artist_location,
                       artist_latitude, artist_longitude)) AS variants
FROM song_files GROUP BY song_id HAVING count(*) > 1
