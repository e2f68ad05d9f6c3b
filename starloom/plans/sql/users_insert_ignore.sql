-- Each user's first earlier play; users new in 2024-03-15's batch take their first batch play.
WITH d AS (SELECT *, CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS fd FROM play_log),
pl AS (SELECT CAST(userId AS BIGINT) AS user_id, firstName, lastName, gender, level, ts, sessionId, itemInSession, fd
        FROM d WHERE page = 'NextSong' AND userId <> ''),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, fd < DATE '2024-03-15'
                               ORDER BY ts, sessionId, itemInSession, firstName NULLS FIRST, lastName NULLS FIRST,
                                        gender NULLS FIRST, level NULLS FIRST) AS rn
  FROM pl WHERE fd <= DATE '2024-03-15'),
tgt AS (SELECT user_id, firstName, lastName, gender, level FROM firsts WHERE rn = 1 AND fd < DATE '2024-03-15'),
bat AS (SELECT user_id, firstName, lastName, gender, level FROM firsts WHERE rn = 1 AND fd = DATE '2024-03-15')
SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level FROM tgt
UNION ALL
SELECT user_id, firstName, lastName, gender, level FROM bat WHERE user_id NOT IN (SELECT user_id FROM tgt)
