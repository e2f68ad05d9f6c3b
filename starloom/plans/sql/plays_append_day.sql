-- Lookup fact of files before 2024-03-15 plus that day's file, nothing removed.
WITH best AS (
  SELECT title, artist_name, duration, min(song_id) AS song_id FROM song_catalogue
  WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL GROUP BY ALL),
ids AS (SELECT DISTINCT song_id, artist_id FROM song_catalogue),
lk AS (SELECT best.*, ids.artist_id FROM best JOIN ids ON best.song_id = ids.song_id),
p AS (SELECT * FROM play_log
      WHERE CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) <= DATE '2024-03-15')
SELECT make_timestamp(p.ts * 1000) AS start_time, TRY_CAST(p.userId AS BIGINT) AS user_id, p.level,
       s.song_id, s.artist_id, p.sessionId AS session_id, p.itemInSession AS item_in_session,
       p.location, p.userAgent AS user_agent
FROM p LEFT JOIN lk s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
WHERE p.page = 'NextSong'
