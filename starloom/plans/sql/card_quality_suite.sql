-- The fourteen row, null-key and unique-key checks after the 2024-03-15 daily run.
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
  FROM l5),
prints AS (
  SELECT DISTINCT c.uuid AS card_id, c.name AS name, c.number AS collector_number, edition
  FROM printings_feed, unnest(cards) AS t(c)),
xwalk AS (
  SELECT DISTINCT p.card_id AS uuid, k.id AS card_id, k.lang AS card_lang
  FROM prints p JOIN card_catalogue k
    ON lower(trim(p.name)) = lower(trim(k.name)) AND p.collector_number = k.collector_number
   AND lower(trim(p.edition)) = lower(trim(k."set"))),
fact AS (
  SELECT DISTINCT md5(x.card_id || l.online_paper || l.store || l.price_type || l.card_type || strftime(l.dt, '%Y-%m-%d')) AS prices_id,
         x.card_id, l.online_paper, l.store, l.price_type, l.card_type, l.currency, l.dt, l.price
  FROM leaves l JOIN xwalk x ON l.card_id = x.uuid
  WHERE l.dt = DATE '2024-03-15'),
blank AS (
  SELECT CASE WHEN regexp_matches("id", '^\s*$') THEN NULL ELSE regexp_replace("id", '\s+$', '') END AS "id",
         CASE WHEN regexp_matches("name", '^\s*$') THEN NULL ELSE regexp_replace("name", '\s+$', '') END AS "name",
         CASE WHEN regexp_matches("lang", '^\s*$') THEN NULL ELSE regexp_replace("lang", '\s+$', '') END AS "lang",
         TRY_CAST("released_at" AS DATE) AS "released_at",
         CASE WHEN regexp_matches("layout", '^\s*$') THEN NULL ELSE regexp_replace("layout", '\s+$', '') END AS "layout",
         CASE WHEN regexp_matches("mana_cost", '^\s*$') THEN NULL ELSE regexp_replace("mana_cost", '\s+$', '') END AS "mana_cost",
         CAST(round("cmc") AS INT) AS "cmc",
         CASE WHEN regexp_matches("type_line", '^\s*$') THEN NULL ELSE regexp_replace("type_line", '\s+$', '') END AS "type_line",
         CASE WHEN regexp_matches("oracle_text", '^\s*$') THEN NULL ELSE regexp_replace("oracle_text", '\s+$', '') END AS "oracle_text",
         CASE WHEN regexp_matches("power", '^\s*$') THEN NULL ELSE regexp_replace("power", '\s+$', '') END AS "power",
         CASE WHEN regexp_matches("toughness", '^\s*$') THEN NULL ELSE regexp_replace("toughness", '\s+$', '') END AS "toughness",
         CASE WHEN regexp_matches(CAST(to_json("colors") AS VARCHAR), '^\s*$') THEN NULL ELSE regexp_replace(CAST(to_json("colors") AS VARCHAR), '\s+$', '') END AS "colors",
         CASE WHEN regexp_matches(CAST(to_json("color_identity") AS VARCHAR), '^\s*$') THEN NULL ELSE regexp_replace(CAST(to_json("color_identity") AS VARCHAR), '\s+$', '') END AS "color_identity",
         CASE WHEN regexp_matches(CAST(to_json("keywords") AS VARCHAR), '^\s*$') THEN NULL ELSE regexp_replace(CAST(to_json("keywords") AS VARCHAR), '\s+$', '') END AS "keywords",
         CASE WHEN regexp_matches(legalities.standard, '^\s*$') THEN NULL ELSE regexp_replace(legalities.standard, '\s+$', '') END AS "standard_legal",
         CASE WHEN regexp_matches(legalities.pioneer, '^\s*$') THEN NULL ELSE regexp_replace(legalities.pioneer, '\s+$', '') END AS "pioneer_legal",
         CASE WHEN regexp_matches(legalities.modern, '^\s*$') THEN NULL ELSE regexp_replace(legalities.modern, '\s+$', '') END AS "modern_legal",
         CASE WHEN regexp_matches(legalities.legacy, '^\s*$') THEN NULL ELSE regexp_replace(legalities.legacy, '\s+$', '') END AS "legacy_legal",
         CASE WHEN regexp_matches(legalities.historic, '^\s*$') THEN NULL ELSE regexp_replace(legalities.historic, '\s+$', '') END AS "historic_legal",
         "reserved" AS "reserved",
         "foil" AS "foil",
         "nonfoil" AS "nonfoil",
         "oversized" AS "oversized",
         "promo" AS "promo",
         "reprint" AS "reprint",
         "variation" AS "variation",
         CASE WHEN regexp_matches("set_id", '^\s*$') THEN NULL ELSE regexp_replace("set_id", '\s+$', '') END AS "set_id",
         CASE WHEN regexp_matches("set", '^\s*$') THEN NULL ELSE regexp_replace("set", '\s+$', '') END AS "set",
         CASE WHEN regexp_matches("set_name", '^\s*$') THEN NULL ELSE regexp_replace("set_name", '\s+$', '') END AS "set_name",
         CASE WHEN regexp_matches("set_type", '^\s*$') THEN NULL ELSE regexp_replace("set_type", '\s+$', '') END AS "set_type",
         CASE WHEN regexp_matches("collector_number", '^\s*$') THEN NULL ELSE regexp_replace("collector_number", '\s+$', '') END AS "collector_number",
         "digital" AS "digital",
         CASE WHEN regexp_matches("rarity", '^\s*$') THEN NULL ELSE regexp_replace("rarity", '\s+$', '') END AS "rarity",
         CASE WHEN regexp_matches("artist", '^\s*$') THEN NULL ELSE regexp_replace("artist", '\s+$', '') END AS "artist",
         CASE WHEN regexp_matches(CAST(to_json("artist_ids") AS VARCHAR), '^\s*$') THEN NULL ELSE regexp_replace(CAST(to_json("artist_ids") AS VARCHAR), '\s+$', '') END AS "artist_ids",
         CASE WHEN regexp_matches("border_color", '^\s*$') THEN NULL ELSE regexp_replace("border_color", '\s+$', '') END AS "border_color",
         CASE WHEN regexp_matches("frame", '^\s*$') THEN NULL ELSE regexp_replace("frame", '\s+$', '') END AS "frame",
         "full_art" AS "full_art",
         "textless" AS "textless",
         "booster" AS "booster",
         "story_spotlight" AS "story_spotlight",
         CASE WHEN regexp_matches("printed_name", '^\s*$') THEN NULL ELSE regexp_replace("printed_name", '\s+$', '') END AS "printed_name",
         CASE WHEN regexp_matches("printed_type_line", '^\s*$') THEN NULL ELSE regexp_replace("printed_type_line", '\s+$', '') END AS "printed_type_line",
         CASE WHEN regexp_matches("printed_text", '^\s*$') THEN NULL ELSE regexp_replace("printed_text", '\s+$', '') END AS "printed_text",
         CASE WHEN regexp_matches("security_stamp", '^\s*$') THEN NULL ELSE regexp_replace("security_stamp", '\s+$', '') END AS "security_stamp",
         CASE WHEN regexp_matches("loyalty", '^\s*$') THEN NULL ELSE regexp_replace("loyalty", '\s+$', '') END AS "loyalty",
         CASE WHEN regexp_matches("watermark", '^\s*$') THEN NULL ELSE regexp_replace("watermark", '\s+$', '') END AS "watermark",
         CASE WHEN regexp_matches(CAST(to_json("produced_mana") AS VARCHAR), '^\s*$') THEN NULL ELSE regexp_replace(CAST(to_json("produced_mana") AS VARCHAR), '\s+$', '') END AS "produced_mana",
         CASE WHEN regexp_matches(CAST(to_json("color_indicator") AS VARCHAR), '^\s*$') THEN NULL ELSE regexp_replace(CAST(to_json("color_indicator") AS VARCHAR), '\s+$', '') END AS "color_indicator",
         TRY_CAST("tcgplayer_etched_id" AS INT) AS "tcgplayer_etched_id",
         CASE WHEN "content_warning" THEN 1 WHEN NOT "content_warning" THEN 0 END AS "content_warning",
         TRY_CAST(regexp_replace(trim("life_modifier"), '^\+', '') AS INT) AS "life_modifier",
         TRY_CAST(regexp_replace(trim("hand_modifier"), '^\+', '') AS INT) AS "hand_modifier"
  FROM card_catalogue),
staged AS (
  SELECT CASE WHEN strlen("id") <= 36 THEN "id" ELSE left("id", list_max(list_filter(range(0, length("id") + 1), lambda k: strlen(left("id", k)) <= 36))) END AS "id",
         CASE WHEN strlen("name") <= 256 THEN "name" ELSE left("name", list_max(list_filter(range(0, length("name") + 1), lambda k: strlen(left("name", k)) <= 256))) END AS "name",
         CASE WHEN strlen("lang") <= 10 THEN "lang" ELSE left("lang", list_max(list_filter(range(0, length("lang") + 1), lambda k: strlen(left("lang", k)) <= 10))) END AS "lang",
         "released_at",
         CASE WHEN strlen("layout") <= 50 THEN "layout" ELSE left("layout", list_max(list_filter(range(0, length("layout") + 1), lambda k: strlen(left("layout", k)) <= 50))) END AS "layout",
         CASE WHEN strlen("mana_cost") <= 256 THEN "mana_cost" ELSE left("mana_cost", list_max(list_filter(range(0, length("mana_cost") + 1), lambda k: strlen(left("mana_cost", k)) <= 256))) END AS "mana_cost",
         "cmc",
         CASE WHEN strlen("type_line") <= 256 THEN "type_line" ELSE left("type_line", list_max(list_filter(range(0, length("type_line") + 1), lambda k: strlen(left("type_line", k)) <= 256))) END AS "type_line",
         CASE WHEN strlen("oracle_text") <= 256 THEN "oracle_text" ELSE left("oracle_text", list_max(list_filter(range(0, length("oracle_text") + 1), lambda k: strlen(left("oracle_text", k)) <= 256))) END AS "oracle_text",
         CASE WHEN strlen("power") <= 10 THEN "power" ELSE left("power", list_max(list_filter(range(0, length("power") + 1), lambda k: strlen(left("power", k)) <= 10))) END AS "power",
         CASE WHEN strlen("toughness") <= 10 THEN "toughness" ELSE left("toughness", list_max(list_filter(range(0, length("toughness") + 1), lambda k: strlen(left("toughness", k)) <= 10))) END AS "toughness",
         CASE WHEN strlen("colors") <= 256 THEN "colors" ELSE left("colors", list_max(list_filter(range(0, length("colors") + 1), lambda k: strlen(left("colors", k)) <= 256))) END AS "colors",
         CASE WHEN strlen("color_identity") <= 256 THEN "color_identity" ELSE left("color_identity", list_max(list_filter(range(0, length("color_identity") + 1), lambda k: strlen(left("color_identity", k)) <= 256))) END AS "color_identity",
         CASE WHEN strlen("keywords") <= 256 THEN "keywords" ELSE left("keywords", list_max(list_filter(range(0, length("keywords") + 1), lambda k: strlen(left("keywords", k)) <= 256))) END AS "keywords",
         CASE WHEN strlen("standard_legal") <= 20 THEN "standard_legal" ELSE left("standard_legal", list_max(list_filter(range(0, length("standard_legal") + 1), lambda k: strlen(left("standard_legal", k)) <= 20))) END AS "standard_legal",
         CASE WHEN strlen("pioneer_legal") <= 20 THEN "pioneer_legal" ELSE left("pioneer_legal", list_max(list_filter(range(0, length("pioneer_legal") + 1), lambda k: strlen(left("pioneer_legal", k)) <= 20))) END AS "pioneer_legal",
         CASE WHEN strlen("modern_legal") <= 20 THEN "modern_legal" ELSE left("modern_legal", list_max(list_filter(range(0, length("modern_legal") + 1), lambda k: strlen(left("modern_legal", k)) <= 20))) END AS "modern_legal",
         CASE WHEN strlen("legacy_legal") <= 20 THEN "legacy_legal" ELSE left("legacy_legal", list_max(list_filter(range(0, length("legacy_legal") + 1), lambda k: strlen(left("legacy_legal", k)) <= 20))) END AS "legacy_legal",
         CASE WHEN strlen("historic_legal") <= 20 THEN "historic_legal" ELSE left("historic_legal", list_max(list_filter(range(0, length("historic_legal") + 1), lambda k: strlen(left("historic_legal", k)) <= 20))) END AS "historic_legal",
         "reserved",
         "foil",
         "nonfoil",
         "oversized",
         "promo",
         "reprint",
         "variation",
         CASE WHEN strlen("set_id") <= 36 THEN "set_id" ELSE left("set_id", list_max(list_filter(range(0, length("set_id") + 1), lambda k: strlen(left("set_id", k)) <= 36))) END AS "set_id",
         CASE WHEN strlen("set") <= 20 THEN "set" ELSE left("set", list_max(list_filter(range(0, length("set") + 1), lambda k: strlen(left("set", k)) <= 20))) END AS "set",
         CASE WHEN strlen("set_name") <= 256 THEN "set_name" ELSE left("set_name", list_max(list_filter(range(0, length("set_name") + 1), lambda k: strlen(left("set_name", k)) <= 256))) END AS "set_name",
         CASE WHEN strlen("set_type") <= 256 THEN "set_type" ELSE left("set_type", list_max(list_filter(range(0, length("set_type") + 1), lambda k: strlen(left("set_type", k)) <= 256))) END AS "set_type",
         CASE WHEN strlen("collector_number") <= 20 THEN "collector_number" ELSE left("collector_number", list_max(list_filter(range(0, length("collector_number") + 1), lambda k: strlen(left("collector_number", k)) <= 20))) END AS "collector_number",
         "digital",
         CASE WHEN strlen("rarity") <= 20 THEN "rarity" ELSE left("rarity", list_max(list_filter(range(0, length("rarity") + 1), lambda k: strlen(left("rarity", k)) <= 20))) END AS "rarity",
         CASE WHEN strlen("artist") <= 256 THEN "artist" ELSE left("artist", list_max(list_filter(range(0, length("artist") + 1), lambda k: strlen(left("artist", k)) <= 256))) END AS "artist",
         CASE WHEN strlen("artist_ids") <= 256 THEN "artist_ids" ELSE left("artist_ids", list_max(list_filter(range(0, length("artist_ids") + 1), lambda k: strlen(left("artist_ids", k)) <= 256))) END AS "artist_ids",
         CASE WHEN strlen("border_color") <= 20 THEN "border_color" ELSE left("border_color", list_max(list_filter(range(0, length("border_color") + 1), lambda k: strlen(left("border_color", k)) <= 20))) END AS "border_color",
         CASE WHEN strlen("frame") <= 256 THEN "frame" ELSE left("frame", list_max(list_filter(range(0, length("frame") + 1), lambda k: strlen(left("frame", k)) <= 256))) END AS "frame",
         "full_art",
         "textless",
         "booster",
         "story_spotlight",
         CASE WHEN strlen("printed_name") <= 256 THEN "printed_name" ELSE left("printed_name", list_max(list_filter(range(0, length("printed_name") + 1), lambda k: strlen(left("printed_name", k)) <= 256))) END AS "printed_name",
         CASE WHEN strlen("printed_type_line") <= 256 THEN "printed_type_line" ELSE left("printed_type_line", list_max(list_filter(range(0, length("printed_type_line") + 1), lambda k: strlen(left("printed_type_line", k)) <= 256))) END AS "printed_type_line",
         CASE WHEN strlen("printed_text") <= 256 THEN "printed_text" ELSE left("printed_text", list_max(list_filter(range(0, length("printed_text") + 1), lambda k: strlen(left("printed_text", k)) <= 256))) END AS "printed_text",
         CASE WHEN strlen("security_stamp") <= 20 THEN "security_stamp" ELSE left("security_stamp", list_max(list_filter(range(0, length("security_stamp") + 1), lambda k: strlen(left("security_stamp", k)) <= 20))) END AS "security_stamp",
         CASE WHEN strlen("loyalty") <= 10 THEN "loyalty" ELSE left("loyalty", list_max(list_filter(range(0, length("loyalty") + 1), lambda k: strlen(left("loyalty", k)) <= 10))) END AS "loyalty",
         CASE WHEN strlen("watermark") <= 20 THEN "watermark" ELSE left("watermark", list_max(list_filter(range(0, length("watermark") + 1), lambda k: strlen(left("watermark", k)) <= 20))) END AS "watermark",
         CASE WHEN strlen("produced_mana") <= 256 THEN "produced_mana" ELSE left("produced_mana", list_max(list_filter(range(0, length("produced_mana") + 1), lambda k: strlen(left("produced_mana", k)) <= 256))) END AS "produced_mana",
         CASE WHEN strlen("color_indicator") <= 256 THEN "color_indicator" ELSE left("color_indicator", list_max(list_filter(range(0, length("color_indicator") + 1), lambda k: strlen(left("color_indicator", k)) <= 256))) END AS "color_indicator",
         "tcgplayer_etched_id",
         "content_warning",
         "life_modifier",
         "hand_modifier"
  FROM blank),
cards AS (SELECT DISTINCT "id" AS card_id, "name" AS card_name, "lang" AS card_lang, "released_at", "layout", "mana_cost", "cmc", "type_line", "oracle_text", "power", "toughness", "colors", "color_identity", "keywords", "standard_legal", "pioneer_legal", "modern_legal", "legacy_legal", "historic_legal", "reserved", "foil", "nonfoil", "oversized", "promo", "reprint", "variation", "set_id", "collector_number", "digital", "rarity", "artist_ids", "border_color", "frame", "full_art", "textless", "booster", "story_spotlight", "printed_name", "printed_type_line", "printed_text", "security_stamp", "loyalty", "watermark", "produced_mana", "color_indicator", "content_warning", "life_modifier", "hand_modifier" FROM staged),
ssets AS (SELECT DISTINCT set_id, "set", set_name, set_type FROM staged),
spairs AS (
  SELECT ids[p] AS artist_id,
         CASE WHEN artist IS NULL THEN NULL ELSE trim(split_part(artist, '&', CAST(p AS INT))) END AS name
  FROM (SELECT from_json(artist_ids, '["VARCHAR"]') AS ids, artist FROM staged WHERE artist_ids IS NOT NULL),
       unnest(range(1, least(len(ids), 3) + 1)) AS t(p)),
sartists AS (SELECT artist_id, max(name) AS artist FROM spairs GROUP BY artist_id),
dates AS (SELECT DISTINCT dt FROM leaves WHERE dt IS NOT NULL),
checks AS (
  SELECT 'cards' AS table_name, 'has_rows' AS check_name, '' AS column_name, (SELECT count(*) FROM cards) AS observed
  UNION ALL SELECT 'sets', 'has_rows', '', (SELECT count(*) FROM ssets)
  UNION ALL SELECT 'artists', 'has_rows', '', (SELECT count(*) FROM sartists)
  UNION ALL SELECT 'time', 'has_rows', '', (SELECT count(*) FROM dates)
  UNION ALL SELECT 'prices', 'has_rows', '', (SELECT count(*) FROM fact)
  UNION ALL SELECT 'cards', 'not_null', 'card_id', (SELECT count(*) FROM cards WHERE card_id IS NULL)
  UNION ALL SELECT 'sets', 'not_null', 'set_id', (SELECT count(*) FROM ssets WHERE set_id IS NULL)
  UNION ALL SELECT 'artists', 'not_null', 'artist_id', (SELECT count(*) FROM sartists WHERE artist_id IS NULL)
  UNION ALL SELECT 'time', 'not_null', 'dt', (SELECT count(*) FROM dates WHERE dt IS NULL)
  UNION ALL SELECT 'prices', 'not_null', 'prices_id', (SELECT count(*) FROM fact WHERE prices_id IS NULL)
  UNION ALL SELECT 'cards', 'unique', 'card_id', (SELECT count(*) FROM (SELECT card_id FROM cards WHERE card_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'sets', 'unique', 'set_id', (SELECT count(*) FROM (SELECT set_id FROM ssets WHERE set_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'artists', 'unique', 'artist_id', (SELECT count(*) FROM (SELECT artist_id FROM sartists WHERE artist_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'time', 'unique', 'dt', (SELECT count(*) FROM (SELECT dt FROM dates GROUP BY 1 HAVING count(*) > 1)))
SELECT table_name, check_name, column_name, observed,
       CASE WHEN check_name = 'has_rows' THEN observed > 0 ELSE observed = 0 END AS passed
FROM checks
