"""Card warehouse jobs: landing, the daily snowflake run, its checks, day reloads and backfills.

Tables remember which landed snapshot they hold, so a stopped run goes on after its
last completed step, a repeated one changes nothing, and one of another snapshot
reloads what it needs. Landed snapshots are written once per snapshot date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.quality import QualityCheckError, SuiteSpec, run_quality_suite
from starloom.plans import cards as c
from starloom.plans.card_feeds import (NS, PRICES_SCHEMA, PRINTINGS_SCHEMA, REJECT_BUDGET, FeedRejectedError, card_feeds,
                                       require_loaded, stage_card_feeds, stage_feed)
from starloom.session import join_path
from starloom.sinks import Warehouse, land_snapshot_once, write_csv_gzip, write_jsonl_gzip
from starloom.sources import read_json_glob

FACT_SCHEMA = ("prices_id string, card_id string, online_paper string, store string, price_type string, "
               "card_type string, currency string, price double, dt date")
TIME_SCHEMA = "dt date, day int, month int, year int"
SETS_SCHEMA = "set_id string, set string, set_name string, set_type string"
ARTISTS_SCHEMA = "artist_id string, artist string"

CARD_SUITE = SuiteSpec(
    has_rows=["cards", "sets", "artists", "time", "prices"],
    not_null=[("cards", "card_id"), ("sets", "set_id"), ("artists", "artist_id"), ("time", "dt"),
              ("prices", "prices_id")],
    unique=[("cards", "card_id"), ("sets", "set_id"), ("artists", "artist_id"), ("time", "dt")],
)


# ----------------------------------------------------------------------------- landing
def land_cards(catalogue: DataFrame, landing: str, snapshot_date: str) -> str:
    """Land the catalogue as gzipped JSON lines (every field, nulls written) once per date."""
    path = join_path(landing, "card_catalogue", f"snapshot_date={snapshot_date}")
    land_snapshot_once(catalogue, path, write_jsonl_gzip)
    return path


def read_landed_cards(spark: SparkSession, path: str, schema) -> DataFrame:
    return read_json_glob(spark, path, schema)


def land_flat_feeds(printings_feed: DataFrame, price_feed: DataFrame, landing: str, snapshot_date: str) -> tuple[str, str]:
    """Flatten the printings and price feeds and land each as gzipped CSV once per date."""
    prints = join_path(landing, "printings_csv", f"snapshot_date={snapshot_date}")
    prices = join_path(landing, "prices_csv", f"snapshot_date={snapshot_date}")
    land_snapshot_once(c.printings(printings_feed), prints, write_csv_gzip)
    land_snapshot_once(c.price_leaves(price_feed).select(*c.LEAF_COLUMNS), prices, write_csv_gzip)
    return prints, prices


# ----------------------------------------------------------------------------- staging
def stage_prices(wh: Warehouse, path: str, budget: int = REJECT_BUDGET) -> tuple[DataFrame, int]:
    """Replace ``staging_prices`` with the good lines of the landed CSV; returns it and the number of bad ones.

    With ``budget`` bad lines or more the load fails and the table keeps its rows.
    """
    landed, _, rejected, loaded = stage_feed(wh, card_feeds(StructType([]))["prices"], path, budget=budget)
    if not loaded:
        raise FeedRejectedError(f"not loaded: prices ({rejected} of {landed} records rejected)")
    return wh.read(NS, "staging_prices"), rejected


def stage_cards_table(wh: Warehouse, catalogue: DataFrame) -> DataFrame:
    """Replace ``staging_cards`` with the 53 staged columns; fails when the table does not exist."""
    wh.require(NS, "staging_cards")
    wh.replace(NS, "staging_cards", c.stage_cards(catalogue))
    return wh.read(NS, "staging_cards")


def reset_cards(wh: Warehouse) -> None:
    """Drop and recreate the card namespace with empty typed staging, dimension and fact tables."""
    wh.drop_namespace(NS)
    wh.create_namespace(NS)
    dim_cards_schema = ", ".join(
        f"`{ {'id': 'card_id', 'name': 'card_name', 'lang': 'card_lang'}.get(n, n)}` {t}"
        for n, t in c.STAGED_CARD_COLUMNS if n not in ("set", "set_name", "set_type", "artist", "tcgplayer_etched_id"))
    for table, schema in (("staging_cards", c.STAGED_CARDS_SCHEMA), ("staging_prints", PRINTINGS_SCHEMA),
                          ("staging_prices", PRICES_SCHEMA), ("cards", dim_cards_schema),
                          ("sets", SETS_SCHEMA), ("artists", ARTISTS_SCHEMA), ("time", TIME_SCHEMA)):
        wh.create_table(NS, table, schema)
    wh.create_table(NS, "prices", FACT_SCHEMA, partition_by=["dt"])


def ensure_cards(wh: Warehouse) -> None:
    if not wh.exists(NS, "prices"):
        reset_cards(wh)


# ----------------------------------------------------------------------------- daily run
def _fact_for(wh: Warehouse, landed_cards: DataFrame, days: list[str]) -> DataFrame:
    """Price facts of ``days``; cards are matched on the landed values, which no column width has cut."""
    leaves = wh.read(NS, "staging_prices").where(F.col("dt").isin([F.lit(d).cast("date") for d in days]))
    fact = c.prices_fact(leaves, c.crosswalk(wh.read(NS, "staging_prints"), landed_cards))
    return fact.select(*[col.split()[0] for col in FACT_SCHEMA.split(", ")])


def held_snapshots(wh: Warehouse, table: str) -> dict[str, str]:
    """The snapshot date of what ``table`` holds: by day for ``prices``, under '' for tables loaded whole."""
    rows = wh.spark.sql(f"SHOW TBLPROPERTIES {wh.name(NS, table)}").where("key LIKE 'snapshot.%'").collect()
    return {r["key"].removeprefix("snapshot."): r["value"] for r in rows if r["value"]}


def mark_snapshot(wh: Warehouse, table: str, days: list[str], snapshot_date: str) -> None:
    """Note which snapshot ``days`` of a table hold; an empty date says that they are being changed."""
    if days:
        notes = ", ".join(f"'snapshot.{d}' = '{snapshot_date}'" for d in days)
        wh.spark.sql(f"ALTER TABLE {wh.name(NS, table)} SET TBLPROPERTIES ({notes})")


def prepare_snapshot(wh: Warehouse, tables: dict[str, DataFrame], landing: str, snapshot_date: str) -> DataFrame:
    """Land, flatten, stage and rebuild the dimensions for one snapshot date; returns the landed cards.

    Staging is shared by all snapshots and marked with its snapshot once complete,
    so a run never reads what another snapshot or an interrupted run has left. A feed
    with too many bad records stops the run.
    """
    cards_path = land_cards(tables["card_catalogue"], landing, snapshot_date)
    prints_path, prices_path = land_flat_feeds(tables["printings_feed"], tables["price_feed"], landing, snapshot_date)
    schema = tables["card_catalogue"].schema
    landed = read_landed_cards(wh.spark, cards_path, schema)
    if held_snapshots(wh, "staging_cards").get("") != snapshot_date:
        mark_snapshot(wh, "staging_cards", [""], "")
        require_loaded(stage_card_feeds(wh, {"cards": cards_path, "printings": prints_path, "prices": prices_path}, schema))
        staged = wh.read(NS, "staging_cards")
        wh.replace(NS, "cards", c.dim_cards(staged))
        wh.replace(NS, "sets", c.dim_sets(staged))
        wh.replace(NS, "artists", c.dim_card_artists(landed))
        wh.replace(NS, "time", c.dim_price_dates(wh.read(NS, "staging_prices")))
        mark_snapshot(wh, "staging_cards", [""], snapshot_date)
    return landed


def load_days(wh: Warehouse, landed_cards: DataFrame, days: list[str], snapshot_date: str) -> None:
    """Replace the facts of ``days`` that hold another snapshot's prices, or none; a day without facts becomes empty."""
    held = held_snapshots(wh, "prices")
    days = [d for d in days if held.get(d) != snapshot_date]
    if not days:
        return
    mark_snapshot(wh, "prices", days, "")
    wh.replace_partitions(NS, "prices", _fact_for(wh, landed_cards, days), "dt", days, derived={"prices_id": c.price_key()})
    mark_snapshot(wh, "prices", days, snapshot_date)


def card_checks(wh: Warehouse, day: str, raise_on_failure: bool = True) -> DataFrame:
    """The fourteen card checks, the prices table holding day ``day`` only."""
    tables = {t: wh.read(NS, t) for t in ("cards", "sets", "artists", "time")}
    tables["prices"] = wh.read(NS, "prices").where(F.col("dt") == F.lit(day).cast("date"))
    return run_quality_suite(wh.spark, tables, CARD_SUITE, raise_on_failure=raise_on_failure)


def run_daily(wh: Warehouse, tables: dict[str, DataFrame], day: str, snapshot_date: str, run_root: str) -> DataFrame:
    """The daily card run for price date ``day`` from the ``snapshot_date`` landing.

    Lands the feeds once, stages three tables, replaces the card, set, artist and date
    dimensions, replaces day ``day`` of the price fact (other days untouched) and runs
    the checks; a failed check fails the run. Returns the fact rows of ``day``.
    """
    ensure_cards(wh)
    landed = prepare_snapshot(wh, tables, join_path(run_root, "landing"), snapshot_date)
    load_days(wh, landed, [day], snapshot_date)
    card_checks(wh, day)
    return read_day(wh, day)


def read_day(wh: Warehouse, day: str) -> DataFrame:
    return (wh.read(NS, "prices").where(F.col("dt") == F.lit(day).cast("date"))
            .select(*c.FACT_COLUMNS))


def replace_price_day(wh: Warehouse, batch: DataFrame, day: str) -> DataFrame:
    """Replace day ``day`` of the stored fact with ``batch``; an empty batch empties the day."""
    mark_snapshot(wh, "prices", [day], "")
    wh.replace_partition(NS, "prices", batch, "dt", day)
    return wh.read(NS, "prices").select(*c.FACT_COLUMNS)


def reconcile(wh: Warehouse, landed_cards: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare ``stored`` facts with the staged feeds; the report is kept in ``price_reconciliation``."""
    report = c.reconcile_prices(wh.read(NS, "staging_prices"), wh.read(NS, "staging_prints"), landed_cards, stored)
    wh.replace(NS, "price_reconciliation", report)
    return wh.read(NS, "price_reconciliation")


def backfill(wh: Warehouse, tables: dict[str, DataFrame], snapshot_date: str, run_root: str) -> DataFrame:
    """The daily run for every date in the feed, as one restartable job.

    Dates that don't hold this snapshot's prices are computed in one pass and replaced,
    never appended to, so a rerun or restart never doubles a row. The dimensions are
    checked once. Then all stored facts are compared with the feeds; days on which
    any are missing or surplus fail the run and are loaded anew by the next one.
    """
    ensure_cards(wh)
    landed = prepare_snapshot(wh, tables, join_path(run_root, "landing"), snapshot_date)
    days = [r.dt.isoformat() for r in wh.read(NS, "time").select("dt").collect()]
    load_days(wh, landed, days, snapshot_date)
    run_quality_suite(wh.spark, {t: wh.read(NS, t) for t in CARD_SUITE.has_rows}, CARD_SUITE)
    facts = wh.read(NS, "prices").where(F.col("dt").isin([F.lit(d).cast("date") for d in days]))
    wrong = sorted(r.dt.isoformat() for r in reconcile(wh, landed, facts).where("missing + surplus > 0").select("dt").distinct().collect())
    if wrong:
        mark_snapshot(wh, "prices", wrong, "")
        raise QualityCheckError("stored prices differ from the feeds on " + ", ".join(wrong))
    return wh.read(NS, "prices").select(*c.FACT_COLUMNS)
