-- The catalogue with text cleansed as for staged events.
WITH ss_blank AS (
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
  FROM ss_blank)
SELECT * FROM ss
