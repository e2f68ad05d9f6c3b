-- Rows minus distinct value combinations (nulls equal) for whole rows and candidate keys.
SELECT 'song_catalogue' AS table_name, 'all' AS column_list,
       (SELECT count(*) FROM song_catalogue) - (SELECT count(*) FROM (SELECT DISTINCT * FROM song_catalogue)) AS surplus
UNION ALL SELECT 'play_log', 'all',
       (SELECT count(*) FROM play_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM play_log))
UNION ALL SELECT 'play_log', 'sessionId,itemInSession',
       (SELECT count(*) FROM play_log) - (SELECT count(*) FROM (SELECT DISTINCT sessionId, itemInSession FROM play_log))
UNION ALL SELECT 'event_csv', 'line',
       (SELECT count(*) FROM event_csv) - (SELECT count(*) FROM (SELECT DISTINCT line FROM event_csv))
UNION ALL SELECT 'card_catalogue', 'all',
       (SELECT count(*) FROM card_catalogue) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_catalogue))
UNION ALL SELECT 'card_catalogue', 'name,set,collector_number,lang',
       (SELECT count(*) FROM card_catalogue)
       - (SELECT count(*) FROM (SELECT DISTINCT name, "set", collector_number, lang FROM card_catalogue))
