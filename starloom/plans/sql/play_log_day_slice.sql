-- Rows of the 2024-03-15 daily log file, unchanged.
SELECT * FROM play_log WHERE source_file = 'log_data/2024/03/2024-03-15-events.json'
