-- One row per play line, with the ids of the lowest exactly matching song id.
WITH best AS (
  SELECT title, artist_name, duration, min(song_id) AS song_id
  FROM song_catalogue
  WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
  GROUP BY title, artist_name, duration),
ids AS (SELECT DISTINCT song_id, artist_id FROM song_catalogue),
songs AS (SELECT best.*, ids.artist_id FROM best JOIN ids ON best.song_id = ids.song_id)
SELECT make_timestamp(p.ts * 1000) AS start_time, TRY_CAST(p.userId AS BIGINT) AS user_id, p.level,
       s.song_id, s.artist_id, p.sessionId AS session_id, p.itemInSession AS item_in_session,
       p.location, p.userAgent AS user_agent
FROM play_log p
LEFT JOIN songs s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
WHERE p.page = 'NextSong'
