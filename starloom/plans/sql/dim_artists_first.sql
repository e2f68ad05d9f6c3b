-- Each artist's attributes from its catalogue row with the lowest song id.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY artist_id
    ORDER BY song_id NULLS FIRST, artist_name NULLS FIRST, artist_location NULLS FIRST,
             artist_latitude NULLS FIRST, artist_longitude NULLS FIRST) AS rn
  FROM song_catalogue WHERE artist_id IS NOT NULL)
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM ranked WHERE rn = 1
