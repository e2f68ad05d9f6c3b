"""Card-price queries and landing steps over a folder of landed raw tables.

Defaults: the price date is 2024-03-15, the channel ``paper`` and the price
type ``retail``; every one can be passed explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.nested import flatten_leaves, key_census
from starloom.operators.profile import profile_columns
from starloom.plans import cards as c
from starloom.session import configure, fresh_root, join_path
from starloom.sinks import write_csv_gzip
from starloom.sources import read_csv_files, read_table

DEFAULT_DAY = "2024-03-15"
LEAF_SCHEMA = ("card_id string, online_paper string, store string, price_type string, card_type string, "
               "dt date, price double, currency string")
PRINTING_SCHEMA = "card_id string, name string, collector_number string, edition string"


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, name)


def land_price_csv(spark: SparkSession, price_feed: DataFrame, path: str) -> DataFrame:
    """Flatten the price feed, land it as gzipped CSV with a header, and read it back."""
    write_csv_gzip(c.price_leaves(price_feed).select(*c.LEAF_COLUMNS), path)
    return read_csv_files(spark, path, LEAF_SCHEMA)


def land_printings_csv(spark: SparkSession, printings_feed: DataFrame, path: str) -> DataFrame:
    """Flatten the printings feed, land it as gzipped CSV with a header, and read it back."""
    write_csv_gzip(c.printings(printings_feed), path)
    return read_csv_files(spark, path, PRINTING_SCHEMA)


def price_feed_flatten(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    root = out_root or fresh_root(spark, "price_feed_flatten")
    return land_price_csv(spark, _t(spark, base_dir, "price_feed"), join_path(root, "prices_csv"))


def printings_feed_flatten(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    root = out_root or fresh_root(spark, "printings_feed_flatten")
    return land_printings_csv(spark, _t(spark, base_dir, "printings_feed"), join_path(root, "prints_csv"))


def store_currencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.store_currencies(_t(spark, base_dir, "price_feed"))


def price_feed_leaves(spark: SparkSession, base_dir: str) -> DataFrame:
    return flatten_leaves(_t(spark, base_dir, "price_feed"), "uuid", "prices")


def price_feed_key_census(spark: SparkSession, base_dir: str) -> DataFrame:
    return key_census(_t(spark, base_dir, "price_feed"), "uuid", "prices")


def card_id_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.crosswalk(c.printings(_t(spark, base_dir, "printings_feed")), _t(spark, base_dir, "card_catalogue"))


def fact_prices_day(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return c.fact_prices_day(_t(spark, base_dir, "card_catalogue"), _t(spark, base_dir, "printings_feed"),
                             _t(spark, base_dir, "price_feed"), day)


def all_prices_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price fact over every feed date (the union of every day's facts)."""
    xw = c.crosswalk(c.printings(_t(spark, base_dir, "printings_feed")), _t(spark, base_dir, "card_catalogue"))
    return c.feed_facts(_t(spark, base_dir, "price_feed"), xw)


def stage_cards_by_paths_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged card rows (without writing them)."""
    return c.stage_cards(_t(spark, base_dir, "card_catalogue"))


def dim_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.dim_cards(c.stage_cards(_t(spark, base_dir, "card_catalogue")))


def dim_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.dim_sets(_t(spark, base_dir, "card_catalogue"))


def dim_card_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.dim_card_artists(_t(spark, base_dir, "card_catalogue"))


def dim_price_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.dim_price_dates(c.price_leaves(_t(spark, base_dir, "price_feed"), distinct=False))


def top_prices_on_day(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY, online_paper: str = "paper",
                      price_type: str = "retail", k: int = 5) -> DataFrame:
    return c.top_prices_on_day(fact_prices_day(spark, base_dir, day), online_paper, price_type, k)


def top_prices_enriched(spark: SparkSession, base_dir: str, online_paper: str = "paper",
                        price_type: str = "retail", k: int = 5) -> DataFrame:
    cat = _t(spark, base_dir, "card_catalogue")
    fact = all_prices_fact(spark, base_dir)
    # The report ends in a DISTINCT over its own columns, so the card rows it needs
    # (id, name, language, set and artist list) can come straight from staging:
    # duplicates collapse there, and the other staged columns are never computed.
    # Only the first artist id is asked for, and one id always fits its staging column.
    card_rows = c.stage_cards(cat.withColumn("artist_ids", F.slice("artist_ids", 1, 1))).select(F.col("id").alias("card_id"), F.col("name").alias("card_name"),
                                          F.col("lang").alias("card_lang"), "set_id", "artist_ids")
    return c.top_prices_enriched(fact, card_rows, c.dim_sets(cat), c.dim_card_artists(cat), None,
                                 online_paper, price_type, k)


def price_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.price_cube(c.price_leaves(_t(spark, base_dir, "price_feed")))


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_columns(_t(spark, base_dir, "card_catalogue"))


def card_price_forecast(spark: SparkSession, base_dir: str, horizon_days: int = 7) -> DataFrame:
    """Linear-trend price forecasts per card series, ``horizon_days`` past each series' last date."""
    from starloom.plans.forecast import forecast_prices

    return forecast_prices(all_prices_fact(spark, base_dir), horizon_days)


def price_moves(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The largest day-over-day price moves per store and card type over the whole feed."""
    from starloom.plans.forecast import price_moves as moves

    return moves(all_prices_fact(spark, base_dir), k)


def set_price_index(spark: SparkSession, base_dir: str, online_paper: str = "paper",
                    price_type: str = "retail") -> DataFrame:
    """Daily set values from the price fact over every feed date."""
    return c.set_price_index(all_prices_fact(spark, base_dir), _t(spark, base_dir, "card_catalogue"),
                             online_paper, price_type)


def price_arbitrage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cheapest and dearest store of every multi-store price, over every feed date."""
    return c.price_arbitrage(all_prices_fact(spark, base_dir))


def price_forecast_backtest(spark: SparkSession, base_dir: str, cutoff: str = "2024-03-24", horizon_days: int = 7) -> DataFrame:
    """Errors of the card price forecasts made at ``cutoff``, beside repeating the last known price."""
    from starloom.plans.forecast import forecast_errors

    return forecast_errors(c.price_leaves(_t(spark, base_dir, "price_feed")), cutoff, horizon_days)
