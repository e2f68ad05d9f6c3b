-- Sorted distinct currency codes reported by each (channel, store).
WITH d AS (SELECT uuid, CAST(prices AS JSON) AS j FROM price_feed),
l1 AS (SELECT uuid, k1, j -> ('$."' || k1 || '"') AS j1 FROM d, unnest(json_keys(j)) AS t1(k1)),
l2 AS (SELECT uuid, k1, k2, (j1 -> ('$."' || k2 || '"')) ->> '$.currency' AS cur FROM l1, unnest(json_keys(j1)) AS t2(k2))
SELECT k1 AS online_paper, k2 AS store,
       coalesce(list_sort(list_distinct(list(cur) FILTER (WHERE cur IS NOT NULL))), []) AS currencies
FROM l2 GROUP BY k1, k2
