-- The user session with the most items, in play order.
WITH f AS (
  SELECT file_name, line_no,
         list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda x: CASE WHEN x = '' THEN NULL
                     WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"')
                     ELSE x END) AS v
  FROM event_csv WHERE line_no <> 0 AND line <> ''),
e AS (
  SELECT file_name, line_no, v[1] AS artist, v[3] AS firstName, v[6] AS lastName,
         TRY_CAST(v[5] AS INT) AS item, TRY_CAST(v[7] AS DOUBLE) AS length,
         TRY_CAST(v[13] AS INT) AS sess, v[14] AS song, TRY_CAST(v[17] AS INT) AS uid
  FROM f WHERE v[1] IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY uid, sess, item ORDER BY file_name DESC, line_no DESC) AS rn
      FROM e WHERE uid IS NOT NULL),
lib AS (SELECT uid AS user_id, sess AS session_id, item AS item_in_session, artist AS artist_name,
               song AS song_title, firstName AS user_first_name, lastName AS user_last_name FROM r WHERE rn = 1),
pick AS (SELECT user_id, session_id FROM lib GROUP BY user_id, session_id
         ORDER BY count(*) DESC, user_id NULLS FIRST, session_id NULLS FIRST LIMIT 1)
SELECT item_in_session, artist_name, song_title, user_first_name, user_last_name
FROM lib JOIN pick USING (user_id, session_id)
ORDER BY item_in_session
