-- One name per artist id: credits split on '&' (first three ids), the greatest name per id.
WITH pairs AS (
  SELECT ids[p] AS artist_id,
         CASE WHEN artist IS NULL THEN NULL ELSE trim(split_part(artist, '&', CAST(p AS INT))) END AS name
  FROM (SELECT artist_ids AS ids, artist FROM card_catalogue WHERE artist_ids IS NOT NULL),
       unnest(range(1, least(len(ids), 3) + 1)) AS t(p)),
artists AS (SELECT artist_id, max(name) AS artist FROM pairs GROUP BY artist_id)
SELECT artist_id, artist FROM artists
