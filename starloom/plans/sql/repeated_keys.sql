-- Identifying values occurring in two or more rows of their raw table.
SELECT 'song_catalogue' AS table_name, 'song_id' AS column_name, song_id AS key_value, count(*) AS n
FROM song_catalogue WHERE song_id IS NOT NULL GROUP BY song_id HAVING count(*) >= 2
UNION ALL
SELECT 'card_catalogue', 'id', id, count(*) FROM card_catalogue WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'printings_feed', 'edition', edition, count(*) FROM printings_feed WHERE edition IS NOT NULL
GROUP BY edition HAVING count(*) >= 2
UNION ALL
SELECT 'price_feed', 'uuid', uuid, count(*) FROM price_feed WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(*) >= 2
