-- The ten most played catalogue songs of each UTC day; a play counts for its lowest exactly matching song id.
WITH best AS (
  SELECT title, artist_name, duration, min(song_id) AS song_id
  FROM song_catalogue
  WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
  GROUP BY title, artist_name, duration),
ids AS (SELECT DISTINCT song_id, artist_id FROM song_catalogue),
songs AS (SELECT best.*, ids.artist_id FROM best JOIN ids ON best.song_id = ids.song_id),
matched AS (
  SELECT CAST(make_timestamp(p.ts * 1000) AS DATE) AS day, s.song_id, s.artist_id, p.song, p.artist,
         NULLIF(p.userId, '') AS listener
  FROM play_log p JOIN songs s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
  WHERE p.page = 'NextSong'),
daily AS (
  SELECT day, song_id, artist_id, max(song) AS title, max(artist) AS artist_name, count(*) AS plays,
         count(DISTINCT listener) AS listeners
  FROM matched GROUP BY day, song_id, artist_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY plays DESC, listeners DESC, song_id,
                               artist_id NULLS FIRST) AS rank
  FROM daily)
SELECT day, CAST(rank AS INT) AS rank, song_id, artist_id, title, artist_name, plays, listeners
FROM ranked WHERE rank <= 10
