-- Plays and distinct listeners rolled up by year, month, day and level.
WITH p AS (
  SELECT CAST(year(t) AS INT) AS year, CAST(month(t) AS INT) AS month, CAST(day(t) AS INT) AS day, level,
         CASE WHEN userId <> '' THEN userId END AS listener
  FROM (SELECT *, make_timestamp(ts * 1000) AS t FROM play_log WHERE page = 'NextSong'))
SELECT year, month, day, level,
       CAST(grouping(year) + grouping(month) + grouping(day) + grouping(level) AS INT) AS rolled_up,
       count(*) AS plays, count(DISTINCT listener) AS listeners
FROM p GROUP BY ROLLUP (year, month, day, level)
