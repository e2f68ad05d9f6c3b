-- Distinct listeners and distinct plays of every artist per year.
WITH p AS (SELECT * FROM play_log WHERE page = 'NextSong' AND userId <> ''),
m AS (
  SELECT c.artist_id, p.ts, p.userId, p.sessionId, p.itemInSession FROM p JOIN song_catalogue c
    ON lower(p.song) = lower(c.title) AND lower(p.artist) = lower(c.artist_name) AND p.length = c.duration
  WHERE c.artist_id IS NOT NULL)
SELECT artist_id, CAST(year(make_timestamp(ts * 1000)) AS INT) AS year,
       count(DISTINCT userId) AS nunique_users,
       count(DISTINCT CAST(sessionId AS VARCHAR) || ':' || CAST(itemInSession AS VARCHAR)) AS plays
FROM m GROUP BY 1, 2
