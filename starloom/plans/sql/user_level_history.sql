-- Each logged-in user's runs of consecutive plays at one level, with validity intervals.
WITH p AS (
  SELECT CAST(userId AS BIGINT) AS user_id, ts, sessionId, itemInSession, level FROM play_log
  WHERE page = 'NextSong' AND userId <> ''),
w AS (
  SELECT *, lag(level) OVER o AS prev_level, row_number() OVER o AS rn FROM p
  WINDOW o AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, level NULLS FIRST)),
starts AS (SELECT * FROM w WHERE rn = 1 OR prev_level IS DISTINCT FROM level)
SELECT user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, level NULLS FIRST) * 1000)
         AS valid_to,
       lead(ts) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, level NULLS FIRST) IS NULL AS is_current
FROM starts
