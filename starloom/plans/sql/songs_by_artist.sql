-- Songs of the most catalogued artist name (lower case), paired with its artist versions.
WITH pick AS (
  SELECT lower(artist_name) AS n FROM song_catalogue WHERE artist_id IS NOT NULL
  GROUP BY lower(artist_name) ORDER BY count(*) DESC, n ASC LIMIT 1),
a AS (SELECT DISTINCT artist_id, artist_name AS name FROM song_catalogue WHERE artist_id IS NOT NULL),
s AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalogue WHERE song_id IS NOT NULL)
SELECT DISTINCT s.title, s.song_id, s.artist_id, a.name AS artist, s.year, s.duration AS song_length
FROM s JOIN a ON s.artist_id = a.artist_id
WHERE lower(a.name) = (SELECT n FROM pick)
