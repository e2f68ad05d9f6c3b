-- Price-feed uuid to every catalogue id of the same printing (name, number, edition).
WITH prints AS (
  SELECT DISTINCT c.uuid AS card_id, c.name AS name, c.number AS collector_number, edition
  FROM printings_feed, unnest(cards) AS t(c)),
xwalk AS (
  SELECT DISTINCT p.card_id AS uuid, k.id AS card_id, k.lang AS card_lang
  FROM prints p JOIN card_catalogue k
    ON lower(trim(p.name)) = lower(trim(k.name)) AND p.collector_number = k.collector_number
   AND lower(trim(p.edition)) = lower(trim(k."set")))
SELECT uuid, card_id, card_lang FROM xwalk
