-- The sessions row at the lowest (session, item) key present.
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
r AS (SELECT *, row_number() OVER (PARTITION BY sess, item ORDER BY file_name DESC, line_no DESC) AS rn FROM e),
t AS (SELECT sess AS session_id, item AS item_in_session, artist AS artist_name, song AS song_title,
             CAST(length AS FLOAT) AS song_length FROM r WHERE rn = 1)
SELECT artist_name, song_title, song_length FROM t
WHERE (session_id, item_in_session) = (
  SELECT (session_id, item_in_session) FROM t
  WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL
  ORDER BY session_id, item_in_session LIMIT 1)
