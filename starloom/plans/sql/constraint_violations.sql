-- Primary-key, not-null and foreign-key breaches of the distinct-version star.
WITH se_blank AS (
  SELECT CASE WHEN regexp_matches(artist, '^\s*$') THEN NULL ELSE regexp_replace(artist, '\s+$', '') END AS artist,
         CASE WHEN regexp_matches(auth, '^\s*$') THEN NULL ELSE regexp_replace(auth, '\s+$', '') END AS auth,
         CASE WHEN regexp_matches(firstName, '^\s*$') THEN NULL ELSE regexp_replace(firstName, '\s+$', '') END AS first_name,
         CASE WHEN regexp_matches(gender, '^\s*$') THEN NULL ELSE regexp_replace(gender, '\s+$', '') END AS gender,
         itemInSession AS item_in_session,
         CASE WHEN regexp_matches(lastName, '^\s*$') THEN NULL ELSE regexp_replace(lastName, '\s+$', '') END AS last_name,
         length AS length,
         CASE WHEN regexp_matches(level, '^\s*$') THEN NULL ELSE regexp_replace(level, '\s+$', '') END AS level,
         CASE WHEN regexp_matches(location, '^\s*$') THEN NULL ELSE regexp_replace(location, '\s+$', '') END AS location,
         CASE WHEN regexp_matches(method, '^\s*$') THEN NULL ELSE regexp_replace(method, '\s+$', '') END AS method,
         CASE WHEN regexp_matches(page, '^\s*$') THEN NULL ELSE regexp_replace(page, '\s+$', '') END AS page,
         registration AS registration,
         sessionId AS session_id,
         CASE WHEN regexp_matches(song, '^\s*$') THEN NULL ELSE regexp_replace(song, '\s+$', '') END AS song,
         status AS status,
         ts AS ts,
         CASE WHEN regexp_matches(userAgent, '^\s*$') THEN NULL ELSE regexp_replace(userAgent, '\s+$', '') END AS user_agent,
         TRY_CAST(regexp_extract(userId, '^\s*(\d+)', 1) AS BIGINT) AS user_id,
         CASE WHEN regexp_matches(source_file, '^\s*$') THEN NULL ELSE regexp_replace(source_file, '\s+$', '') END AS source_file
  FROM play_log),
se AS (
  SELECT CASE WHEN strlen(artist) <= 256 THEN artist ELSE left(artist, list_max(list_filter(range(0, length(artist) + 1), lambda k: strlen(left(artist, k)) <= 256))) END AS artist,
         CASE WHEN strlen(auth) <= 256 THEN auth ELSE left(auth, list_max(list_filter(range(0, length(auth) + 1), lambda k: strlen(left(auth, k)) <= 256))) END AS auth,
         CASE WHEN strlen(first_name) <= 256 THEN first_name ELSE left(first_name, list_max(list_filter(range(0, length(first_name) + 1), lambda k: strlen(left(first_name, k)) <= 256))) END AS first_name,
         CASE WHEN strlen(gender) <= 256 THEN gender ELSE left(gender, list_max(list_filter(range(0, length(gender) + 1), lambda k: strlen(left(gender, k)) <= 256))) END AS gender,
         item_in_session,
         CASE WHEN strlen(last_name) <= 256 THEN last_name ELSE left(last_name, list_max(list_filter(range(0, length(last_name) + 1), lambda k: strlen(left(last_name, k)) <= 256))) END AS last_name,
         length,
         CASE WHEN strlen(level) <= 256 THEN level ELSE left(level, list_max(list_filter(range(0, length(level) + 1), lambda k: strlen(left(level, k)) <= 256))) END AS level,
         CASE WHEN strlen(location) <= 256 THEN location ELSE left(location, list_max(list_filter(range(0, length(location) + 1), lambda k: strlen(left(location, k)) <= 256))) END AS location,
         CASE WHEN strlen(method) <= 256 THEN method ELSE left(method, list_max(list_filter(range(0, length(method) + 1), lambda k: strlen(left(method, k)) <= 256))) END AS method,
         CASE WHEN strlen(page) <= 256 THEN page ELSE left(page, list_max(list_filter(range(0, length(page) + 1), lambda k: strlen(left(page, k)) <= 256))) END AS page,
         registration,
         session_id,
         CASE WHEN strlen(song) <= 256 THEN song ELSE left(song, list_max(list_filter(range(0, length(song) + 1), lambda k: strlen(left(song, k)) <= 256))) END AS song,
         status,
         ts,
         CASE WHEN strlen(user_agent) <= 256 THEN user_agent ELSE left(user_agent, list_max(list_filter(range(0, length(user_agent) + 1), lambda k: strlen(left(user_agent, k)) <= 256))) END AS user_agent,
         user_id,
         CASE WHEN strlen(source_file) <= 256 THEN source_file ELSE left(source_file, list_max(list_filter(range(0, length(source_file) + 1), lambda k: strlen(left(source_file, k)) <= 256))) END AS source_file
  FROM se_blank),
ss_blank AS (
  SELECT CASE WHEN regexp_matches(song_id, '^\s*$') THEN NULL ELSE regexp_replace(song_id, '\s+$', '') END AS song_id,
         num_songs,
         CASE WHEN regexp_matches(title, '^\s*$') THEN NULL ELSE regexp_replace(title, '\s+$', '') END AS title,
         CASE WHEN regexp_matches(artist_id, '^\s*$') THEN NULL ELSE regexp_replace(artist_id, '\s+$', '') END AS artist_id,
         CASE WHEN regexp_matches(artist_name, '^\s*$') THEN NULL ELSE regexp_replace(artist_name, '\s+$', '') END AS artist_name,
         CASE WHEN regexp_matches(artist_location, '^\s*$') THEN NULL ELSE regexp_replace(artist_location, '\s+$', '') END AS artist_location,
         artist_latitude,
         artist_longitude,
         duration,
         year
  FROM song_catalogue),
ss AS (
  SELECT CASE WHEN strlen(song_id) <= 256 THEN song_id ELSE left(song_id, list_max(list_filter(range(0, length(song_id) + 1), lambda k: strlen(left(song_id, k)) <= 256))) END AS song_id,
         num_songs,
         CASE WHEN strlen(title) <= 256 THEN title ELSE left(title, list_max(list_filter(range(0, length(title) + 1), lambda k: strlen(left(title, k)) <= 256))) END AS title,
         CASE WHEN strlen(artist_id) <= 256 THEN artist_id ELSE left(artist_id, list_max(list_filter(range(0, length(artist_id) + 1), lambda k: strlen(left(artist_id, k)) <= 256))) END AS artist_id,
         CASE WHEN strlen(artist_name) <= 256 THEN artist_name ELSE left(artist_name, list_max(list_filter(range(0, length(artist_name) + 1), lambda k: strlen(left(artist_name, k)) <= 256))) END AS artist_name,
         CASE WHEN strlen(artist_location) <= 256 THEN artist_location ELSE left(artist_location, list_max(list_filter(range(0, length(artist_location) + 1), lambda k: strlen(left(artist_location, k)) <= 256))) END AS artist_location,
         artist_latitude,
         artist_longitude,
         duration,
         year
  FROM ss_blank),
users AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM se WHERE user_id IS NOT NULL),
artists AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM ss WHERE artist_id IS NOT NULL),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM ss WHERE song_id IS NOT NULL)
SELECT 'users' AS table_name, 'primary_key' AS constraint_type, 'user_id' AS column_name,
       CAST(user_id AS VARCHAR) AS key_value, count(*) AS rows
FROM users GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'artists', 'primary_key', 'artist_id', artist_id, count(*) FROM artists GROUP BY artist_id HAVING count(*) > 1
UNION ALL
SELECT 'songs', 'primary_key', 'song_id', song_id, count(*) FROM songs GROUP BY song_id HAVING count(*) > 1
