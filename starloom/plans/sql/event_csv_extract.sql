-- Data lines parsed by position (quoted fields may hold commas and doubled quotes);
-- rows without an artist are dropped; empty fields are null.
WITH f AS (
  SELECT file_name, line_no,
         list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda x: CASE WHEN x = '' THEN NULL
                     WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"')
                     ELSE x END) AS v
  FROM event_csv WHERE line_no <> 0 AND line <> '')
SELECT v[1] AS artist, v[3] AS firstName, v[4] AS gender, TRY_CAST(v[5] AS INT) AS itemInSession,
       v[6] AS lastName, TRY_CAST(v[7] AS DOUBLE) AS length, v[8] AS level, v[9] AS location,
       TRY_CAST(v[13] AS INT) AS sessionId, v[14] AS song, TRY_CAST(v[17] AS INT) AS userId
FROM f WHERE v[1] IS NOT NULL
