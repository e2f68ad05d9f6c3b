-- Distinct song records of the catalogue that carry a song id.
SELECT DISTINCT song_id, title, artist_id, year, duration
FROM song_catalogue
WHERE song_id IS NOT NULL
