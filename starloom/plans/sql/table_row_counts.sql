-- Row count of each raw input table.
SELECT 'song_catalogue' AS table_name, count(*) AS row_count FROM song_catalogue
UNION ALL SELECT 'play_log', count(*) FROM play_log
UNION ALL SELECT 'event_csv', count(*) FROM event_csv
UNION ALL SELECT 'card_catalogue', count(*) FROM card_catalogue
UNION ALL SELECT 'printings_feed', count(*) FROM printings_feed
UNION ALL SELECT 'price_feed', count(*) FROM price_feed
