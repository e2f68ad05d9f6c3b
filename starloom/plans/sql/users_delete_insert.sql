-- User versions of earlier files, minus users in 2024-03-15's batch, plus the batch's versions.
WITH d AS (SELECT *, CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS fd FROM play_log),
tgt AS (SELECT DISTINCT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
        FROM d WHERE fd < DATE '2024-03-15' AND userId <> ''),
bat AS (SELECT DISTINCT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
        FROM d WHERE fd = DATE '2024-03-15' AND userId <> '')
SELECT * FROM tgt WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM bat WHERE user_id IS NOT NULL)
UNION ALL SELECT * FROM bat
