"""Card-price warehouse: feed flattening, staging, snowflake dimensions and price facts.

Inputs are the bulk card catalogue (one object per printing and language), the
printings feed (one object per edition listing its cards) and the price feed
(one nested JSON price history per card uuid). The price feed's uuids map to
catalogue ids through the printings feed by name, collector number and edition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import cleanse_frame, date_text, hash_key, json_array_get, map_values, normalize_key, signed_int, to_int_rounded, to_json_text
from starloom.operators.nested import zip_explode
from starloom.operators.pick import canonical_value
from starloom.session import SHUFFLE_PARTITIONS

# Currency of each known price store; any other store has no currency.
STORE_CURRENCY = {"cardmarket": "EUR", "tcgplayer": "USD", "cardkingdom": "USD", "cardhoarder": "USD"}

# Price documents whose listed prices one task of a report over all days holds.
CARDS_PER_TASK = 1000

# Price documents: channel -> store -> {currency, price_type -> card_type -> date -> price}.
# The store level mixes a text entry with objects, so it is read as text values
# and each price_type object is parsed on its own.
_DOC_SCHEMA = "map<string, map<string, map<string, string>>>"
_PRICE_TYPE_SCHEMA = "map<string, map<string, double>>"

LEAF_COLUMNS = ("card_id", "online_paper", "store", "price_type", "card_type", "dt", "price", "currency")
FACT_COLUMNS = ("prices_id", "card_id", "online_paper", "store", "price_type", "card_type", "currency", "dt", "price")


# ----------------------------------------------------------------------------- price feed
def _stores(price_feed: DataFrame) -> DataFrame:
    doc = price_feed.select("uuid", "prices").select(
        F.col("uuid").alias("card_id"), F.from_json("prices", _DOC_SCHEMA).alias("doc"))
    # explode_outer plus a null-key filter keeps the same rows as explode (map keys
    # are never null), but Spark infers no non-empty filter in front of it; that
    # filter would repeat from_json, parsing every price document twice.
    channels = (doc.select("card_id", F.explode_outer("doc").alias("online_paper", "stores"))
                .where(F.col("online_paper").isNotNull()))
    return channels.select("card_id", "online_paper", F.explode("stores").alias("store", "entries"))


def _price_entries(price_feed: DataFrame) -> DataFrame:
    """Every price type of a store with its entry of the document, as text."""
    return _stores(price_feed).select("card_id", "online_paper", "store", F.explode("entries").alias("price_type", "body")).where(
        F.col("price_type") != "currency")


def price_leaves(price_feed: DataFrame, distinct: bool = True, only_day: str | None = None) -> DataFrame:
    """One row per distinct price leaf with the store's currency.

    The store's own ``currency`` entry is not a leaf; empty objects and ``{}``
    documents give no rows; a JSON null price gives a null price. Callers that
    deduplicate later anyway (the price fact) or only need distinct dates or
    extremes pass ``distinct=False``, which saves the shuffle. ``only_day`` (``yyyy-MM-dd``) looks up that day's prices instead of
    listing those of all days.
    """
    entries = _price_entries(price_feed)
    # Dealt out by card first, equal leaves meet in one task without a shuffle of their own.
    return _listed(entries.repartition("card_id"), only_day).distinct() if distinct else _listed(entries, only_day)


def _listed(entries: DataFrame, only_day: str | None = None) -> DataFrame:
    """The price leaves of ``_price_entries``."""
    cards = entries.select("card_id", "online_paper", "store", "price_type",
                         F.explode(F.from_json("body", _PRICE_TYPE_SCHEMA)).alias("card_type", "days"))
    if only_day is None:
        prices = [F.explode("days").alias("day", "price")]
    else:
        cards = cards.where(F.map_contains_key("days", F.lit(only_day)))
        prices = [F.lit(only_day).alias("day"), F.try_element_at("days", F.lit(only_day)).alias("price")]
    leaves = cards.select("card_id", "online_paper", "store", "price_type", "card_type", *prices)
    return leaves.select("card_id", "online_paper", "store", "price_type", "card_type",
                         F.to_date("day", "yyyy-MM-dd").alias("dt"), "price",
                         map_values("store", STORE_CURRENCY).alias("currency"))


def store_currencies(price_feed: DataFrame) -> DataFrame:
    """Per (channel, store) seen in the feed, the sorted distinct currency codes it reports."""
    stores = _stores(price_feed).select("online_paper", "store",
                                        F.try_element_at("entries", F.lit("currency")).alias("currency"))
    return (stores.groupBy("online_paper", "store")
            .agg(F.sort_array(F.collect_set("currency")).alias("currencies")))


# ----------------------------------------------------------------------------- printings feed
def printings(printings_feed: DataFrame) -> DataFrame:
    """One row per distinct listed printing: price-feed uuid, name, number and edition."""
    return (printings_feed.select("edition", F.explode("cards").alias("c"))
            .select(F.col("c.uuid").alias("card_id"), F.col("c.name").alias("name"),
                    F.col("c.number").alias("collector_number"), "edition")
            .distinct())


def crosswalk(printing_rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Price-feed uuid to every catalogue card id (all languages) of the same printing.

    Names and edition/set codes match after trimming spaces and folding case;
    collector numbers match exactly. Both sides are small relative to the price
    facts, so the map is built once and the facts join it a single time.
    """
    p = printing_rows.select(F.col("card_id").alias("uuid"), normalize_key("name").alias("_n"),
                             F.col("collector_number").alias("_c"), normalize_key("edition").alias("_e"))
    c = catalogue.select(F.col("id").alias("card_id"), F.col("lang").alias("card_lang"),
                         normalize_key("name").alias("_n"), F.col("collector_number").alias("_c"),
                         normalize_key("set").alias("_e"))
    return p.join(c, ["_n", "_c", "_e"]).select("uuid", "card_id", "card_lang").distinct()


def price_key() -> Column:
    """The hashed key of a price fact, from its other columns."""
    return hash_key("card_id", "online_paper", "store", "price_type", "card_type", date_text("dt"))


def _under_catalogue_ids(rows: DataFrame, xwalk: DataFrame) -> DataFrame:
    """``rows`` once for every catalogue card that their price-feed uuid denotes."""
    j = rows.join(xwalk.select(F.col("uuid").alias("card_id"), F.col("card_id").alias("_cat_id")), "card_id")
    return j.withColumn("card_id", F.col("_cat_id")).drop("_cat_id")


def _dealt_by_card(rows: DataFrame) -> DataFrame:
    """``rows`` with all of a card in one task, so equal ones meet there.

    A card's rows follow one another and so are packed much closer in the shuffle than
    rows dealt out by all their columns. Tasks aren't merged by their packed size.
    """
    return rows.repartition(SHUFFLE_PARTITIONS, "card_id")


def prices_fact(leaves: DataFrame, xwalk: DataFrame, one_day: bool = False) -> DataFrame:
    """Price leaves under catalogue card ids with the hashed price key; distinct rows.

    The result is deduplicated after the join, so ``leaves`` need not be. The key
    follows from the other columns, so it is added last and never shuffled. With
    ``one_day``, leaves are taken to be few and aren't dealt out by card.
    """
    rows = _under_catalogue_ids(leaves, xwalk).select(*FACT_COLUMNS[1:])
    rows = (rows if one_day else _dealt_by_card(rows)).distinct()
    return rows.select(price_key().alias("prices_id"), *FACT_COLUMNS[1:])


def feed_facts(price_feed: DataFrame, xwalk: DataFrame) -> DataFrame:
    """``prices_fact`` of the whole feed, for reports over all days.

    The feed's entries are matched and dealt out by card before their days are listed,
    so shuffles carry each entry once instead of a row for each of its prices, and
    reports that group or order by card need no further shuffle. Entries grow a lot when
    listed, so they aren't merged into fewer tasks by their size before, and a larger
    feed gets more tasks.
    """
    tasks = max(SHUFFLE_PARTITIONS, int(price_feed.count() // CARDS_PER_TASK))
    entries = _under_catalogue_ids(_price_entries(price_feed), xwalk).repartition(tasks, "card_id")
    return _listed(entries).select(*FACT_COLUMNS[1:]).distinct().select(price_key().alias("prices_id"), *FACT_COLUMNS[1:])


def fact_prices_day(catalogue: DataFrame, printings_feed: DataFrame, price_feed: DataFrame, day: str) -> DataFrame:
    """One day's prices mapped to catalogue ids, under the hashed key."""
    leaves = price_leaves(price_feed, distinct=False, only_day=day)
    return prices_fact(leaves, crosswalk(printings(printings_feed), catalogue), one_day=True)


def reconcile_prices(leaves: DataFrame, printing_rows: DataFrame, catalogue: DataFrame, stored: DataFrame) -> DataFrame:
    """Per day, channel and store: what became of the feed's prices, and how the stored fact differs.

    ``leaves`` counts the feed's prices: those whose card isn't in the printings
    (``no_printing``), those whose printing has no catalogue card (``no_card``) and the
    rest (``mapped``). ``missing`` are facts that ``stored`` lacks; ``surplus`` are stored
    rows that aren't facts, and every repeat of a stored row.
    """
    group = ["dt", "online_paper", "store"]
    xwalk = crosswalk(printing_rows, catalogue)
    known = (printing_rows.select("card_id", F.lit(0).alias("mapped")).unionByName(xwalk.select(F.col("uuid").alias("card_id"), F.lit(1).alias("mapped")))
             .groupBy("card_id").agg(F.max("mapped").alias("mapped")))
    traced = leaves.join(known, "card_id", "left").groupBy(*group).agg(
        F.count(F.lit(1)).alias("leaves"), F.count_if(F.col("mapped").isNull()).alias("no_printing"),
        F.count_if(F.col("mapped") == 0).alias("no_card"), F.count_if(F.col("mapped") == 1).alias("mapped"))
    # A fact's key follows from its other columns, so only a stored key that doesn't is compared.
    columns = FACT_COLUMNS[1:]
    facts = _under_catalogue_ids(leaves, xwalk).select(*columns, F.lit(None).cast("string").alias("wrong_key"), F.lit(1).alias("due"), F.lit(0).alias("held"))
    wrong_key = F.when(~F.col("prices_id").eqNullSafe(price_key()), F.coalesce("prices_id", F.lit("")))
    both = (_dealt_by_card(facts.unionByName(stored.select(*columns, wrong_key.alias("wrong_key"), F.lit(0).alias("due"), F.lit(1).alias("held"))))
            .groupBy(*columns, "wrong_key").agg(F.max("due").alias("due"), F.sum("held").alias("held")))
    compared = both.groupBy(*group).agg(F.sum(F.greatest(F.col("due") - F.col("held"), F.lit(0))).alias("missing"),
                                        F.sum(F.greatest(F.col("held") - F.col("due"), F.lit(0))).alias("surplus"))
    counts = ["leaves", "no_printing", "no_card", "mapped", "missing", "surplus"]
    return (traced.unionByName(compared, allowMissingColumns=True).groupBy(*group)
            .agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in counts]))


# ----------------------------------------------------------------------------- staging
_LEGAL = ("standard", "pioneer", "modern", "legacy", "historic")

# Declared byte widths of staged text columns; undeclared text is 256 bytes.
TEXT_WIDTHS = {
    "id": 36, "set_id": 36,
    "lang": 10, "power": 10, "toughness": 10, "loyalty": 10,
    "layout": 50,
    "set": 20, "collector_number": 20, "rarity": 20, "border_color": 20, "security_stamp": 20, "watermark": 20,
    "standard_legal": 20, "pioneer_legal": 20, "modern_legal": 20, "legacy_legal": 20, "historic_legal": 20,
}

STAGED_CARD_COLUMNS = (
    ("id", "string"), ("name", "string"), ("lang", "string"), ("released_at", "date"), ("layout", "string"),
    ("mana_cost", "string"), ("cmc", "int"), ("type_line", "string"), ("oracle_text", "string"),
    ("power", "string"), ("toughness", "string"), ("colors", "string"), ("color_identity", "string"),
    ("keywords", "string"), ("standard_legal", "string"), ("pioneer_legal", "string"), ("modern_legal", "string"),
    ("legacy_legal", "string"), ("historic_legal", "string"), ("reserved", "boolean"), ("foil", "boolean"),
    ("nonfoil", "boolean"), ("oversized", "boolean"), ("promo", "boolean"), ("reprint", "boolean"),
    ("variation", "boolean"), ("set_id", "string"), ("set", "string"), ("set_name", "string"),
    ("set_type", "string"), ("collector_number", "string"), ("digital", "boolean"), ("rarity", "string"),
    ("artist", "string"), ("artist_ids", "string"), ("border_color", "string"), ("frame", "string"),
    ("full_art", "boolean"), ("textless", "boolean"), ("booster", "boolean"), ("story_spotlight", "boolean"),
    ("printed_name", "string"), ("printed_type_line", "string"), ("printed_text", "string"),
    ("security_stamp", "string"), ("loyalty", "string"), ("watermark", "string"), ("produced_mana", "string"),
    ("color_indicator", "string"), ("tcgplayer_etched_id", "int"), ("content_warning", "int"),
    ("life_modifier", "int"), ("hand_modifier", "int"),
)
STAGED_CARDS_SCHEMA = ", ".join(f"`{n}` {t}" for n, t in STAGED_CARD_COLUMNS)


def stage_cards(catalogue: DataFrame) -> DataFrame:
    """The catalogue in 53 typed staging columns.

    Legalities split into five columns; lists become compact JSON text; text is
    repaired, blank text becomes null, trailing blanks go, and values are cut to
    their declared byte widths.
    """
    list_cols = {f.name for f in catalogue.schema.fields if f.dataType.typeName() == "array"}
    columns = []
    for name, typ in STAGED_CARD_COLUMNS:
        if name.endswith("_legal"):
            src = F.col("legalities." + name[: -len("_legal")])
        elif name in list_cols:
            src = to_json_text(name)
        else:
            src = F.col(name)
        width = None
        if typ == "string":
            expr, width = src, TEXT_WIDTHS.get(name, 256)
        elif name == "released_at":
            expr = F.try_to_date(F.trim(src), "yyyy-MM-dd")
        elif name == "cmc":
            expr = to_int_rounded(src)
        elif name == "content_warning":
            expr = F.when(src, F.lit(1)).when(~src, F.lit(0)).cast("int")
        elif name in ("life_modifier", "hand_modifier"):
            expr = signed_int(src)
        elif typ == "int":
            expr = src.try_cast("int")
        else:
            expr = src.cast(typ)
        columns.append((name, expr, width))
    return cleanse_frame(catalogue, columns)


# ----------------------------------------------------------------------------- dimensions
_CARD_DROPPED = ("set", "set_name", "set_type", "artist", "tcgplayer_etched_id")


def dim_cards(staged: DataFrame) -> DataFrame:
    """Distinct staged cards without set and artist attributes; id, name, lang renamed."""
    rename = {"id": "card_id", "name": "card_name", "lang": "card_lang"}
    cols = [F.col(n).alias(rename.get(n, n)) for n, _ in STAGED_CARD_COLUMNS if n not in _CARD_DROPPED]
    return staged.select(*cols).distinct()


def dim_sets(catalogue: DataFrame) -> DataFrame:
    """Distinct set attributes."""
    return catalogue.select("set_id", "set", "set_name", "set_type").distinct()


def dim_card_artists(catalogue: DataFrame, cap: int = 3) -> DataFrame:
    """One name per artist id: shared credits split on '&', the greatest name per id."""
    rows = catalogue.where(F.col("artist_ids").isNotNull()).select("artist_ids", "artist")
    pairs = zip_explode(rows, "artist_ids", "artist", cap=cap, id_name="artist_id", name_name="artist_name")
    return canonical_value(pairs, "artist_id", "artist_name").withColumnRenamed("artist_name", "artist")


def dim_price_dates(leaves: DataFrame) -> DataFrame:
    """Every price date with day, month and year."""
    d = leaves.select("dt").where(F.col("dt").isNotNull()).distinct()
    return d.select("dt", F.dayofmonth("dt").cast("int").alias("day"), F.month("dt").cast("int").alias("month"),
                    F.year("dt").cast("int").alias("year"))


# ----------------------------------------------------------------------------- queries
def top_prices_on_day(fact_day: DataFrame, online_paper: str, price_type: str, k: int = 5) -> DataFrame:
    """The k highest prices of one day's facts for a channel and price type."""
    rows = (fact_day.where((F.col("online_paper") == F.lit(online_paper)) & (F.col("price_type") == F.lit(price_type))
                           & F.col("price").isNotNull())
            .select("prices_id", "card_id", "store", "card_type", "price").distinct())
    return rows.orderBy(F.desc("price"), "prices_id", "card_id", "store", "card_type").limit(k)


def top_prices_enriched(fact: DataFrame, cards: DataFrame, sets: DataFrame, artists: DataFrame,
                        dates: DataFrame | None, online_paper: str, price_type: str, k: int = 5) -> DataFrame:
    """The k highest prices over all dates with card, set, first artist and date attributes.

    ``dates`` is the date dimension; when None, day, month and year are computed
    from each fact's date, which gives the same rows because every fact date is
    in the dimension.
    """
    f = fact.where((F.col("online_paper") == F.lit(online_paper)) & (F.col("price_type") == F.lit(price_type))
                   & F.col("price").isNotNull()).select("card_id", "store", "dt", "price")
    c = cards.select("card_id", "card_name", "card_lang", "set_id",
                     json_array_get("artist_ids", 0).alias("first_artist"))
    a = artists.select(F.col("artist_id").alias("first_artist"), "artist")
    j = f.join(c, "card_id").join(sets, "set_id").join(a, "first_artist")
    if dates is None:
        j = j.select("*", F.dayofmonth("dt").cast("int").alias("day"), F.month("dt").cast("int").alias("month"),
                     F.year("dt").cast("int").alias("year"))
    else:
        j = j.join(dates, "dt")
    cols = ["card_name", "card_lang", "set_name", "set", "set_type", "artist", "store", "day", "month", "year", "price"]
    rows = j.select(*cols).distinct()
    return rows.orderBy(F.desc("price"), *[F.asc_nulls_first(c) for c in cols[:-1]]).limit(k)


def price_cube(leaves: DataFrame) -> DataFrame:
    """Leaves with a price, grouped by currency and cubed over store, price type and card type."""
    rows = leaves.where(F.col("price").isNotNull())
    dims = ["store", "price_type", "card_type"]
    sets = [["currency"] + [d for i, d in enumerate(dims) if mask & (4 >> i) == 0] for mask in range(8)]
    cube = rows.groupingSets(sets, "currency", *dims).agg(
        F.count(F.lit(1)).alias("leaves"), F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        (F.grouping("store") * 4 + F.grouping("price_type") * 2 + F.grouping("card_type")).cast("int")
        .alias("rolled_mask"))
    return cube.select("currency", "store", "price_type", "card_type", "rolled_mask",
                       "leaves", "avg_price", "min_price", "max_price")


def set_price_index(fact: DataFrame, catalogue: DataFrame, online_paper: str = "paper",
                    price_type: str = "retail", lang: str = "en") -> DataFrame:
    """Daily value of every set per store, currency and card type.

    The fact carries a price under the catalogue id of each language of a
    printing; keeping one language (English by default) counts every printing
    once. Per set and day: distinct priced cards, highest price, total price
    (summed exactly as DECIMAL(18,4), so the total never depends on the order
    in which tasks add) and the average as that total over the priced rows.
    All measures are mergeable aggregates, so a set holding a large share of
    the fact is combined map-side.
    """
    cards = (catalogue.where(F.col("lang") == F.lit(lang))
             .select(F.col("id").alias("card_id"), "set", "set_name").distinct())
    f = (fact.where((F.col("online_paper") == F.lit(online_paper)) & (F.col("price_type") == F.lit(price_type))
                    & F.col("price").isNotNull())
         .select("card_id", "store", "currency", "card_type", "dt", "price"))
    return (f.join(cards, "card_id")
            .groupBy("set", "set_name", "store", "currency", "card_type", "dt")
            .agg(F.count_distinct("card_id").alias("cards"), F.count(F.lit(1)).alias("_n"),
                 F.max("price").alias("max_price"), F.sum(F.col("price").cast("decimal(18,4)")).alias("total_price"))
            .select("set", "set_name", "store", "currency", "card_type", "dt", "cards",
                    (F.col("total_price").cast("double") / F.col("_n")).alias("avg_price"),
                    "max_price", "total_price"))


def price_arbitrage(fact: DataFrame) -> DataFrame:
    """Cross-store price spreads: per card, channel, price type, card type, currency
    and day priced by at least two stores, the cheapest and dearest store.

    Ties on price go to the store name that sorts first. One grouped aggregate
    (min/max by a struct of price and store), combined map-side.
    """
    rows = fact.where(F.col("price").isNotNull() & F.col("store").isNotNull())
    keys = ["card_id", "online_paper", "price_type", "card_type", "currency", "dt"]
    out = rows.groupBy(*keys).agg(
        F.count_distinct("store").alias("stores"),
        F.min(F.struct("price", "store")).alias("_lo"),
        F.min(F.struct((-F.col("price")).alias("neg"), F.col("store"))).alias("_hi"))
    return (out.where(F.col("stores") >= 2)
            .select(*keys, "stores", F.col("_lo.store").alias("cheapest_store"), F.col("_lo.price").alias("min_price"),
                    F.col("_hi.store").alias("dearest_store"), (-F.col("_hi.neg")).alias("max_price"),
                    ((-F.col("_hi.neg")) - F.col("_lo.price")).alias("spread")))
