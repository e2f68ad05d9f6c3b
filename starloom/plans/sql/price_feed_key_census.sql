-- Distinct object keys at each nesting level of the price documents.
WITH RECURSIVE r(lvl, k, j) AS (
  SELECT 0, CAST(NULL AS VARCHAR), CAST(prices AS JSON) FROM price_feed
  WHERE json_type(CAST(prices AS JSON)) = 'OBJECT'
  UNION ALL
  SELECT r.lvl + 1, t.k, r.j -> ('$."' || t.k || '"')
  FROM r, unnest(json_keys(r.j)) AS t(k) WHERE json_type(r.j) = 'OBJECT')
SELECT DISTINCT CAST(lvl AS INT) AS level, k AS key FROM r WHERE lvl > 0
