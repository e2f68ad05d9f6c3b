-- Each artist's attributes from its row with the greatest year, then greatest song id.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY artist_id
    ORDER BY year DESC NULLS LAST, song_id DESC NULLS LAST, artist_name DESC NULLS LAST,
             artist_location DESC NULLS LAST, artist_latitude DESC NULLS LAST,
             artist_longitude DESC NULLS LAST) AS rn
  FROM song_catalogue WHERE artist_id IS NOT NULL)
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM ranked WHERE rn = 1
