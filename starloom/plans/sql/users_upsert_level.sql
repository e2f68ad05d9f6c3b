-- Users after upserting 2024-03-15's plays: names kept from earlier files, level from the batch's last play.
WITH d AS (SELECT *, CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS fd FROM play_log),
pl AS (SELECT CAST(userId AS BIGINT) AS user_id, firstName, lastName, gender, level, ts, sessionId, itemInSession, fd
        FROM d WHERE page = 'NextSong' AND userId <> ''),
f AS (SELECT *, row_number() OVER (PARTITION BY user_id, fd < DATE '2024-03-15'
                                    ORDER BY ts, sessionId, itemInSession, firstName NULLS FIRST, lastName NULLS FIRST,
                                             gender NULLS FIRST) AS rn
      FROM pl WHERE fd <= DATE '2024-03-15'),
l AS (SELECT *, row_number() OVER (PARTITION BY user_id, fd < DATE '2024-03-15'
                                    ORDER BY ts DESC, sessionId DESC, itemInSession DESC, level DESC NULLS LAST) AS rn
      FROM pl WHERE fd <= DATE '2024-03-15'),
tf AS (SELECT * FROM f WHERE rn = 1 AND fd < DATE '2024-03-15'),
bf AS (SELECT * FROM f WHERE rn = 1 AND fd = DATE '2024-03-15'),
tl AS (SELECT * FROM l WHERE rn = 1 AND fd < DATE '2024-03-15'),
bl AS (SELECT * FROM l WHERE rn = 1 AND fd = DATE '2024-03-15'),
keys AS (SELECT user_id FROM tf UNION SELECT user_id FROM bf)
SELECT k.user_id,
       CASE WHEN tf.user_id IS NOT NULL THEN tf.firstName ELSE bf.firstName END AS first_name,
       CASE WHEN tf.user_id IS NOT NULL THEN tf.lastName ELSE bf.lastName END AS last_name,
       CASE WHEN tf.user_id IS NOT NULL THEN tf.gender ELSE bf.gender END AS gender,
       CASE WHEN bl.user_id IS NOT NULL THEN bl.level ELSE tl.level END AS level
FROM keys k LEFT JOIN tf ON k.user_id = tf.user_id LEFT JOIN bf ON k.user_id = bf.user_id
LEFT JOIN tl ON k.user_id = tl.user_id LEFT JOIN bl ON k.user_id = bl.user_id
