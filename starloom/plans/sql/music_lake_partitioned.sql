-- Plays paired with every case-insensitive catalogue match, numbered by start second, session, item and song.
WITH pairs AS (
  SELECT make_timestamp((p.ts - (p.ts % 1000)) * 1000) AS start_time, TRY_CAST(p.userId AS BIGINT) AS user_id, p.level,
         c.song_id, c.artist_id, p.sessionId AS session_id, p.itemInSession AS item_in_session, p.location,
         p.userAgent AS user_agent
  FROM play_log p JOIN song_catalogue c
    ON lower(p.song) = lower(c.title) AND lower(p.artist) = lower(c.artist_name) AND p.length = c.duration
  WHERE p.page = 'NextSong')
SELECT row_number() OVER (ORDER BY start_time, session_id, item_in_session, song_id, user_id NULLS FIRST,
                                  level NULLS FIRST, artist_id NULLS FIRST, location NULLS FIRST,
                                  user_agent NULLS FIRST) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent,
       CAST(year(start_time) AS INT) AS year, CAST(month(start_time) AS INT) AS month
FROM pairs
