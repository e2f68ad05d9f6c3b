"""Card jobs run end to end over a folder of landed raw tables.

Each run writes into a fresh folder under the session's warehouse directory
with run-unique namespace names and returns its main table read back.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import card_feeds, histories, music_jobs
from starloom.plans import card_jobs as jobs
from starloom.plans.card_queries import DEFAULT_DAY, land_price_csv
from starloom.plans.cards import price_leaves
from starloom.session import configure, fresh_root, join_path
from starloom.operators.rows import union_all
from starloom.sinks import Warehouse
from starloom.sources import read_table

FEEDS = ("card_catalogue", "printings_feed", "price_feed")


def new_run(spark: SparkSession, job: str) -> tuple[Warehouse, str]:
    configure(spark)
    root = fresh_root(spark, job)
    return Warehouse(spark, join_path(root, "warehouse"), suffix="_" + uuid.uuid4().hex[:8]), root


def _feeds(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, base_dir, t) for t in FEEDS}


def stage_cards_by_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, _ = new_run(spark, "stage_cards_by_paths")
    jobs.reset_cards(wh)
    return jobs.stage_cards_table(wh, read_table(spark, base_dir, "card_catalogue"))


def stage_prices_reject_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the flattened price CSV, then stage it under the reject budget."""
    wh, root = new_run(spark, "stage_prices_reject_budget")
    jobs.reset_cards(wh)
    path = join_path(root, "landing", "prices_csv")
    land_price_csv(spark, read_table(spark, base_dir, "price_feed"), path)
    staged, _ = jobs.stage_prices(wh, path)
    return staged


def stage_card_feeds(spark: SparkSession, base_dir: str, extra: Mapping[str, Sequence[str]] | None = None,
                     snapshot_date: str = DEFAULT_DAY) -> DataFrame:
    """Land the three feeds and stage them; ``extra`` adds raw records by feed name."""
    wh, root = new_run(spark, "stage_card_feeds")
    jobs.reset_cards(wh)
    feeds, landing = _feeds(spark, base_dir), join_path(root, "landing")
    prints, prices = jobs.land_flat_feeds(feeds["printings_feed"], feeds["price_feed"], landing, snapshot_date)
    paths = {"cards": jobs.land_cards(feeds["card_catalogue"], landing, snapshot_date), "printings": prints, "prices": prices}
    return card_feeds.stage_card_feeds(wh, paths, feeds["card_catalogue"].schema, extra)


def card_snapshot_landing(spark: SparkSession, base_dir: str, snapshot_date: str = DEFAULT_DAY) -> DataFrame:
    """Land the catalogue snapshot for ``snapshot_date`` (once) and read it back."""
    _, root = new_run(spark, "card_snapshot_landing")
    cat = read_table(spark, base_dir, "card_catalogue")
    path = jobs.land_cards(cat, join_path(root, "landing"), snapshot_date)
    return jobs.read_landed_cards(spark, path, cat.schema)


def card_snowflake_daily(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY,
                         snapshot_date: str | None = None) -> DataFrame:
    wh, root = new_run(spark, "card_snowflake_daily")
    return jobs.run_daily(wh, _feeds(spark, base_dir), day, snapshot_date or day, root)


def card_quality_suite(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Run the daily load for ``day`` and report its fourteen checks."""
    wh, root = new_run(spark, "card_quality_suite")
    jobs.run_daily(wh, _feeds(spark, base_dir), day, day, root)
    return jobs.card_checks(wh, day)


def card_prices_backfill(spark: SparkSession, base_dir: str, snapshot_date: str = DEFAULT_DAY) -> DataFrame:
    wh, root = new_run(spark, "card_prices_backfill")
    return jobs.backfill(wh, _feeds(spark, base_dir), snapshot_date, root)


def price_load_reconciliation(spark: SparkSession, base_dir: str, stored: DataFrame | None = None,
                              snapshot_date: str = DEFAULT_DAY) -> DataFrame:
    """The report on ``stored`` facts, by default those that the backfill loads."""
    wh, root = new_run(spark, "price_load_reconciliation")
    feeds = _feeds(spark, base_dir)
    if stored is None:
        jobs.backfill(wh, feeds, snapshot_date, root)
        return wh.read(jobs.NS, "price_reconciliation")
    jobs.ensure_cards(wh)
    return jobs.reconcile(wh, jobs.prepare_snapshot(wh, feeds, join_path(root, "landing"), snapshot_date), stored)


def price_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the price periods of the whole feed."""
    wh, _ = new_run(spark, "price_change_history")
    return histories.price_changes(histories.load_price_history(wh, price_leaves(read_table(spark, base_dir, "price_feed"))))


def warehouse_reset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop and recreate both namespaces with empty typed tables; list every table's columns.

    The music staging schemas are derived from the raw inputs by the staging
    transforms. Returns ``(namespace, table_name, column_name, data_type, rows)``.
    """
    wh, _ = new_run(spark, "warehouse_reset")
    music_jobs.reset_music(wh, read_table(spark, base_dir, "play_log"), read_table(spark, base_dir, "song_catalogue"))
    jobs.reset_cards(wh)
    parts = []
    for ns in (music_jobs.NS, jobs.NS):
        for t in sorted(x.name for x in spark.catalog.listTables(wh.db(ns))):
            df = wh.read(ns, t)
            cols = spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in df.schema.fields],
                                         "column_name string, data_type string")
            rows = df.agg(F.count(F.lit(1)).alias("rows"))
            parts.append(cols.crossJoin(rows).select(F.lit(ns).alias("namespace"), F.lit(t).alias("table_name"),
                                                     "column_name", "data_type", "rows"))
    return union_all(*parts)
