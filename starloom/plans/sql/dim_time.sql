-- Distinct play instants (milliseconds kept) with calendar parts, Monday = 0.
WITH t AS (SELECT DISTINCT make_timestamp(ts * 1000) AS start_time FROM play_log WHERE page = 'NextSong')
SELECT start_time, CAST(hour(start_time) AS INT) AS hour, CAST(day(start_time) AS INT) AS day,
       CAST(weekofyear(start_time) AS INT) AS week, CAST(month(start_time) AS INT) AS month,
       CAST(year(start_time) AS INT) AS year, CAST(isodow(start_time) - 1 AS INT) AS weekday
FROM t
