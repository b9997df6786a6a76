SELECT artist_id,
       count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude)) AS variants,
       count(DISTINCT song_id) AS songs
FROM song_files GROUP BY artist_id
HAVING count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude)) > 1
