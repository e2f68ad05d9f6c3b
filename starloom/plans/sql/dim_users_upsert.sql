-- First-seen names and gender per user, level of the user's last play.
WITH p AS (
  SELECT CAST(userId AS BIGINT) AS user_id, * FROM play_log
  WHERE page = 'NextSong' AND userId <> ''),
f AS (
  SELECT user_id, firstName, lastName, gender, row_number() OVER (
    PARTITION BY user_id ORDER BY ts, sessionId, itemInSession,
    firstName NULLS FIRST, lastName NULLS FIRST, gender NULLS FIRST) AS rn FROM p),
l AS (
  SELECT user_id, level, row_number() OVER (
    PARTITION BY user_id ORDER BY ts DESC, sessionId DESC, itemInSession DESC, level DESC NULLS LAST) AS rn FROM p)
SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM f JOIN l ON f.user_id = l.user_id AND l.rn = 1
WHERE f.rn = 1
