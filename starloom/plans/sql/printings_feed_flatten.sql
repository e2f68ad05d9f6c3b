-- One row per distinct listed printing, tagged with its edition.
WITH prints AS (
  SELECT DISTINCT c.uuid AS card_id, c.name AS name, c.number AS collector_number, edition
  FROM printings_feed, unnest(cards) AS t(c))
SELECT card_id, name, collector_number, edition FROM prints
