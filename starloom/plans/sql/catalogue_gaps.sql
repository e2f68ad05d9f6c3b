-- Played songs without an exact match, each compared with every catalogue song of the same folded title and artist.
WITH gaps AS (
  SELECT artist, song, length, count(DISTINCT (sessionId, itemInSession)) AS plays,
         count(DISTINCT NULLIF(userId, '')) AS listeners
  FROM play_log p
  WHERE page = 'NextSong' AND NOT EXISTS (
    SELECT 1 FROM song_catalogue c WHERE c.title = p.song AND c.artist_name = p.artist AND c.duration = p.length)
  GROUP BY artist, song, length),
ranked AS (
  SELECT g.*, c.song_id, abs(c.duration - g.length) AS length_gap,
         row_number() OVER (PARTITION BY g.artist, g.song, g.length ORDER BY abs(c.duration - g.length), c.song_id) AS place
  FROM gaps g LEFT JOIN song_catalogue c
    ON lower(trim(c.title)) = lower(trim(g.song)) AND lower(trim(c.artist_name)) = lower(trim(g.artist)))
SELECT artist, song, length, plays, listeners,
       CASE WHEN song_id IS NULL THEN 'absent' WHEN length_gap = 0 THEN 'text' ELSE 'length' END AS reason,
       song_id, length_gap
FROM ranked WHERE place = 1
