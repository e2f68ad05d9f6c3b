-- Lookup-matched plays against first-seen songs and artists, numbered by start time, session and item.
WITH songs AS (SELECT song_id, title, artist_id, year, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY title, artist_id, year, duration) AS rn
    FROM song_catalogue WHERE song_id IS NOT NULL) WHERE rn = 1),
artists AS (SELECT artist_id, artist_name AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY song_id, artist_name, artist_location,
                                 artist_latitude, artist_longitude) AS rn
    FROM song_catalogue WHERE artist_id IS NOT NULL) WHERE rn = 1),
lk AS (SELECT s.title, a.name, s.duration, min(s.song_id) AS song_id
       FROM songs s JOIN artists a ON s.artist_id = a.artist_id GROUP BY ALL),
lk2 AS (SELECT lk.*, s.artist_id FROM lk JOIN songs s ON lk.song_id = s.song_id),
fact AS (
  SELECT make_timestamp(p.ts * 1000) AS start_time, TRY_CAST(p.userId AS BIGINT) AS user_id, p.level,
         l.song_id, l.artist_id, p.sessionId AS session_id, p.itemInSession AS item_in_session, p.location,
         p.userAgent AS user_agent
  FROM play_log p LEFT JOIN lk2 l ON p.song = l.title AND p.artist = l.name AND p.length = l.duration
  WHERE p.page = 'NextSong')
SELECT row_number() OVER (ORDER BY start_time, session_id, item_in_session, user_id NULLS FIRST,
                                  level NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST,
                                  location NULLS FIRST, user_agent NULLS FIRST) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM fact
