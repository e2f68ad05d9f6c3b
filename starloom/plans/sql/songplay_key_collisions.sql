-- Session-and-second hash keys held by two or more distinct plays.
WITH p AS (
  SELECT sessionId AS session_id, make_timestamp((ts - (ts % 1000)) * 1000) AS start_time, itemInSession
  FROM play_log WHERE page = 'NextSong')
SELECT md5(CAST(session_id AS VARCHAR) || strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       session_id, start_time, count(DISTINCT itemInSession) AS plays
FROM p GROUP BY session_id, start_time
HAVING count(DISTINCT itemInSession) >= 2
