-- Every price date in the feed with day, month and year.
WITH d AS (SELECT uuid, CAST(prices AS JSON) AS j FROM price_feed),
l1 AS (SELECT uuid, k1, j -> ('$."' || k1 || '"') AS j1 FROM d, unnest(json_keys(j)) AS t1(k1)),
l2 AS (SELECT uuid, k1, k2, j1 -> ('$."' || k2 || '"') AS j2 FROM l1, unnest(json_keys(j1)) AS t2(k2)),
l3 AS (SELECT uuid, k1, k2, k3, j2 -> ('$."' || k3 || '"') AS j3 FROM l2, unnest(json_keys(j2)) AS t3(k3) WHERE k3 <> 'currency'),
l4 AS (SELECT uuid, k1, k2, k3, k4, j3 -> ('$."' || k4 || '"') AS j4 FROM l3, unnest(json_keys(j3)) AS t4(k4)),
l5 AS (SELECT uuid, k1, k2, k3, k4, k5, j4 ->> ('$."' || k5 || '"') AS v FROM l4, unnest(json_keys(j4)) AS t5(k5)),
leaves AS (
  SELECT DISTINCT uuid AS card_id, k1 AS online_paper, k2 AS store, k3 AS price_type, k4 AS card_type,
         TRY_CAST(k5 AS DATE) AS dt, CAST(v AS DOUBLE) AS price,
         CASE k2 WHEN 'cardmarket' THEN 'EUR' WHEN 'tcgplayer' THEN 'USD'
                 WHEN 'cardkingdom' THEN 'USD' WHEN 'cardhoarder' THEN 'USD' END AS currency
  FROM l5)
SELECT DISTINCT dt, CAST(day(dt) AS INT) AS day, CAST(month(dt) AS INT) AS month, CAST(year(dt) AS INT) AS year
FROM leaves WHERE dt IS NOT NULL
