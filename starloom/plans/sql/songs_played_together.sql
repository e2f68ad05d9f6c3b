-- The ten songs that share most sessions with each played song; a play counts for its lowest exactly matching song id.
WITH songs AS (
  SELECT title, artist_name, duration, min(song_id) AS song_id
  FROM song_catalogue
  WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
  GROUP BY title, artist_name, duration),
held AS (
  SELECT DISTINCT p.sessionId AS session_id, s.song_id
  FROM play_log p JOIN songs s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
  WHERE p.page = 'NextSong'),
sessions AS (SELECT song_id, count(*) AS n FROM held GROUP BY song_id),
pairs AS (
  SELECT a.song_id, b.song_id AS other_song_id, count(*) AS together
  FROM held a JOIN held b ON a.session_id = b.session_id AND a.song_id <> b.song_id
  GROUP BY a.song_id, b.song_id),
ranked AS (
  SELECT pairs.*, row_number() OVER (PARTITION BY pairs.song_id ORDER BY together DESC, o.n, other_song_id) AS rank
  FROM pairs JOIN sessions o ON o.song_id = other_song_id)
SELECT r.song_id, CAST(rank AS INT) AS rank, other_song_id, together AS sessions_together, together / s.n AS share
FROM ranked r JOIN sessions s ON s.song_id = r.song_id
WHERE rank <= 10
