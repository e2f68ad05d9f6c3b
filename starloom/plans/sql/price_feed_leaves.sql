-- Every non-object value of each price document with its key path and JSON text.
WITH RECURSIVE r(uuid, path, j) AS (
  SELECT uuid, CAST([] AS VARCHAR[]), CAST(prices AS JSON) FROM price_feed
  WHERE json_type(CAST(prices AS JSON)) = 'OBJECT'
  UNION ALL
  SELECT r.uuid, list_append(r.path, k), r.j -> ('$."' || k || '"')
  FROM r, unnest(json_keys(r.j)) AS t(k) WHERE json_type(r.j) = 'OBJECT')
SELECT uuid, path, CAST(len(path) AS INT) AS depth, CAST(j AS VARCHAR) AS value
FROM r WHERE json_type(j) <> 'OBJECT'
