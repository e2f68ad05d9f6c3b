-- All user attributes from the user's latest play.
WITH ranked AS (
  SELECT CAST(userId AS BIGINT) AS user_id, firstName, lastName, gender, level,
         row_number() OVER (PARTITION BY CAST(userId AS BIGINT)
           ORDER BY ts DESC, sessionId DESC, itemInSession DESC, firstName DESC NULLS LAST,
                    lastName DESC NULLS LAST, gender DESC NULLS LAST, level DESC NULLS LAST) AS rn
  FROM play_log WHERE page = 'NextSong' AND userId <> '')
SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM ranked WHERE rn = 1
