-- Distinct users per year playing songs of the artist with the most catalogue rows.
WITH pick AS (
  SELECT artist_id FROM song_catalogue WHERE artist_id IS NOT NULL
  GROUP BY artist_id ORDER BY count(*) DESC, artist_id ASC LIMIT 1),
p AS (SELECT * FROM play_log WHERE page = 'NextSong' AND userId <> ''),
m AS (
  SELECT p.ts, p.userId FROM p JOIN song_catalogue c
    ON lower(p.song) = lower(c.title) AND lower(p.artist) = lower(c.artist_name) AND p.length = c.duration
  WHERE c.artist_id = (SELECT artist_id FROM pick))
SELECT CAST(year(make_timestamp(ts * 1000)) AS INT) AS year, count(DISTINCT userId) AS nunique_users
FROM m GROUP BY 1
