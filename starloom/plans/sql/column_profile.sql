-- Per catalogue column: Spark type name, duplicate share and null share (null counted as a value), five lowest distinct values as text.
SELECT 'id' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("id" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("id" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("id" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("id" AS VARCHAR)) FILTER (WHERE CAST("id" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'name' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("name" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("name" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("name" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("name" AS VARCHAR)) FILTER (WHERE CAST("name" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'lang' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("lang" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("lang" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("lang" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("lang" AS VARCHAR)) FILTER (WHERE CAST("lang" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'released_at' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("released_at" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("released_at" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("released_at" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("released_at" AS VARCHAR)) FILTER (WHERE CAST("released_at" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'layout' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("layout" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("layout" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("layout" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("layout" AS VARCHAR)) FILTER (WHERE CAST("layout" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'mana_cost' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("mana_cost" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("mana_cost" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("mana_cost" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("mana_cost" AS VARCHAR)) FILTER (WHERE CAST("mana_cost" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'cmc' AS column_name, 'double' AS data_type,
       (count(*) - count(DISTINCT CAST("cmc" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("cmc" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("cmc" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("cmc" AS VARCHAR)) FILTER (WHERE CAST("cmc" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'type_line' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("type_line" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("type_line" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("type_line" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("type_line" AS VARCHAR)) FILTER (WHERE CAST("type_line" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'oracle_text' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("oracle_text" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("oracle_text" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("oracle_text" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("oracle_text" AS VARCHAR)) FILTER (WHERE CAST("oracle_text" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'power' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("power" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("power" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("power" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("power" AS VARCHAR)) FILTER (WHERE CAST("power" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'toughness' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("toughness" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("toughness" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("toughness" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("toughness" AS VARCHAR)) FILTER (WHERE CAST("toughness" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'colors' AS column_name, 'array<string>' AS data_type,
       (count(*) - count(DISTINCT CAST(to_json("colors") AS VARCHAR)) - CASE WHEN count(*) > count(CAST(to_json("colors") AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST(to_json("colors") AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST(to_json("colors") AS VARCHAR)) FILTER (WHERE CAST(to_json("colors") AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'color_identity' AS column_name, 'array<string>' AS data_type,
       (count(*) - count(DISTINCT CAST(to_json("color_identity") AS VARCHAR)) - CASE WHEN count(*) > count(CAST(to_json("color_identity") AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST(to_json("color_identity") AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST(to_json("color_identity") AS VARCHAR)) FILTER (WHERE CAST(to_json("color_identity") AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'keywords' AS column_name, 'array<string>' AS data_type,
       (count(*) - count(DISTINCT CAST(to_json("keywords") AS VARCHAR)) - CASE WHEN count(*) > count(CAST(to_json("keywords") AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST(to_json("keywords") AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST(to_json("keywords") AS VARCHAR)) FILTER (WHERE CAST(to_json("keywords") AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'legalities' AS column_name, 'struct<standard:string,pioneer:string,modern:string,legacy:string,historic:string>' AS data_type,
       (count(*) - count(DISTINCT CAST(to_json("legalities") AS VARCHAR)) - CASE WHEN count(*) > count(CAST(to_json("legalities") AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST(to_json("legalities") AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST(to_json("legalities") AS VARCHAR)) FILTER (WHERE CAST(to_json("legalities") AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'reserved' AS column_name, 'boolean' AS data_type,
       (count(*) - count(DISTINCT CAST("reserved" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("reserved" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("reserved" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("reserved" AS VARCHAR)) FILTER (WHERE CAST("reserved" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'foil' AS column_name, 'boolean' AS data_type,
       (count(*) - count(DISTINCT CAST("foil" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("foil" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("foil" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("foil" AS VARCHAR)) FILTER (WHERE CAST("foil" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'nonfoil' AS column_name, 'boolean' AS data_type,
       (count(*) - count(DISTINCT CAST("nonfoil" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("nonfoil" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("nonfoil" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("nonfoil" AS VARCHAR)) FILTER (WHERE CAST("nonfoil" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'oversized' AS column_name, 'boolean' AS data_type,
       (count(*) - count(DISTINCT CAST("oversized" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("oversized" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("oversized" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("oversized" AS VARCHAR)) FILTER (WHERE CAST("oversized" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'promo' AS column_name, 'boolean' AS data_type,
       (count(*) - count(DISTINCT CAST("promo" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("promo" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("promo" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("promo" AS VARCHAR)) FILTER (WHERE CAST("promo" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'reprint' AS column_name, 'boolean' AS data_type,
       (count(*) - count(DISTINCT CAST("reprint" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("reprint" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("reprint" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("reprint" AS VARCHAR)) FILTER (WHERE CAST("reprint" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'variation' AS column_name, 'boolean' AS data_type,
       (count(*) - count(DISTINCT CAST("variation" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("variation" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("variation" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("variation" AS VARCHAR)) FILTER (WHERE CAST("variation" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'set_id' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("set_id" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("set_id" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("set_id" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("set_id" AS VARCHAR)) FILTER (WHERE CAST("set_id" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'set' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("set" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("set" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("set" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("set" AS VARCHAR)) FILTER (WHERE CAST("set" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'set_name' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("set_name" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("set_name" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("set_name" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("set_name" AS VARCHAR)) FILTER (WHERE CAST("set_name" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'set_type' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("set_type" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("set_type" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("set_type" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("set_type" AS VARCHAR)) FILTER (WHERE CAST("set_type" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'collector_number' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("collector_number" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("collector_number" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("collector_number" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("collector_number" AS VARCHAR)) FILTER (WHERE CAST("collector_number" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'digital' AS column_name, 'boolean' AS data_type,
       (count(*) - count(DISTINCT CAST("digital" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("digital" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("digital" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("digital" AS VARCHAR)) FILTER (WHERE CAST("digital" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'rarity' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("rarity" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("rarity" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("rarity" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("rarity" AS VARCHAR)) FILTER (WHERE CAST("rarity" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'artist' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("artist" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("artist" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("artist" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("artist" AS VARCHAR)) FILTER (WHERE CAST("artist" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'artist_ids' AS column_name, 'array<string>' AS data_type,
       (count(*) - count(DISTINCT CAST(to_json("artist_ids") AS VARCHAR)) - CASE WHEN count(*) > count(CAST(to_json("artist_ids") AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST(to_json("artist_ids") AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST(to_json("artist_ids") AS VARCHAR)) FILTER (WHERE CAST(to_json("artist_ids") AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'border_color' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("border_color" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("border_color" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("border_color" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("border_color" AS VARCHAR)) FILTER (WHERE CAST("border_color" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'frame' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("frame" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("frame" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("frame" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("frame" AS VARCHAR)) FILTER (WHERE CAST("frame" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'full_art' AS column_name, 'boolean' AS data_type,
       (count(*) - count(DISTINCT CAST("full_art" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("full_art" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("full_art" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("full_art" AS VARCHAR)) FILTER (WHERE CAST("full_art" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'textless' AS column_name, 'boolean' AS data_type,
       (count(*) - count(DISTINCT CAST("textless" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("textless" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("textless" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("textless" AS VARCHAR)) FILTER (WHERE CAST("textless" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'booster' AS column_name, 'boolean' AS data_type,
       (count(*) - count(DISTINCT CAST("booster" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("booster" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("booster" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("booster" AS VARCHAR)) FILTER (WHERE CAST("booster" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'story_spotlight' AS column_name, 'boolean' AS data_type,
       (count(*) - count(DISTINCT CAST("story_spotlight" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("story_spotlight" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("story_spotlight" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("story_spotlight" AS VARCHAR)) FILTER (WHERE CAST("story_spotlight" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'printed_name' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("printed_name" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("printed_name" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("printed_name" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("printed_name" AS VARCHAR)) FILTER (WHERE CAST("printed_name" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'printed_type_line' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("printed_type_line" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("printed_type_line" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("printed_type_line" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("printed_type_line" AS VARCHAR)) FILTER (WHERE CAST("printed_type_line" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'printed_text' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("printed_text" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("printed_text" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("printed_text" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("printed_text" AS VARCHAR)) FILTER (WHERE CAST("printed_text" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'security_stamp' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("security_stamp" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("security_stamp" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("security_stamp" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("security_stamp" AS VARCHAR)) FILTER (WHERE CAST("security_stamp" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'loyalty' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("loyalty" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("loyalty" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("loyalty" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("loyalty" AS VARCHAR)) FILTER (WHERE CAST("loyalty" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'watermark' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("watermark" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("watermark" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("watermark" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("watermark" AS VARCHAR)) FILTER (WHERE CAST("watermark" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'produced_mana' AS column_name, 'array<string>' AS data_type,
       (count(*) - count(DISTINCT CAST(to_json("produced_mana") AS VARCHAR)) - CASE WHEN count(*) > count(CAST(to_json("produced_mana") AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST(to_json("produced_mana") AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST(to_json("produced_mana") AS VARCHAR)) FILTER (WHERE CAST(to_json("produced_mana") AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'color_indicator' AS column_name, 'array<string>' AS data_type,
       (count(*) - count(DISTINCT CAST(to_json("color_indicator") AS VARCHAR)) - CASE WHEN count(*) > count(CAST(to_json("color_indicator") AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST(to_json("color_indicator") AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST(to_json("color_indicator") AS VARCHAR)) FILTER (WHERE CAST(to_json("color_indicator") AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'tcgplayer_etched_id' AS column_name, 'bigint' AS data_type,
       (count(*) - count(DISTINCT CAST("tcgplayer_etched_id" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("tcgplayer_etched_id" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("tcgplayer_etched_id" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("tcgplayer_etched_id" AS VARCHAR)) FILTER (WHERE CAST("tcgplayer_etched_id" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'content_warning' AS column_name, 'boolean' AS data_type,
       (count(*) - count(DISTINCT CAST("content_warning" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("content_warning" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("content_warning" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("content_warning" AS VARCHAR)) FILTER (WHERE CAST("content_warning" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'life_modifier' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("life_modifier" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("life_modifier" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("life_modifier" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("life_modifier" AS VARCHAR)) FILTER (WHERE CAST("life_modifier" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
UNION ALL
SELECT 'hand_modifier' AS column_name, 'string' AS data_type,
       (count(*) - count(DISTINCT CAST("hand_modifier" AS VARCHAR)) - CASE WHEN count(*) > count(CAST("hand_modifier" AS VARCHAR)) THEN 1 ELSE 0 END) / count(*) AS duplicate_share,
       (count(*) - count(CAST("hand_modifier" AS VARCHAR))) / count(*) AS null_share,
       coalesce(list_slice(list_sort(list_distinct(list(CAST("hand_modifier" AS VARCHAR)) FILTER (WHERE CAST("hand_modifier" AS VARCHAR) IS NOT NULL))), 1, 5), []) AS samples
FROM card_catalogue
