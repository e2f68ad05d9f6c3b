"""Staging of the three card feeds from their landed files, under one limit of bad records.

Every landed line is one record. Bad records are set aside in a table of their own per
feed; with ``REJECT_BUDGET`` of them or more, a feed's staging table keeps its old rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions import signed_int
from starloom.plans import cards as c
from starloom.sinks import Warehouse

NS = "cards"
# Records a load may reject before it fails.
REJECT_BUDGET = 100
PRINTINGS_SCHEMA = "card_id string, name string, collector_number string, edition string"
PRICES_SCHEMA = ("card_id string, online_paper string, store string, price_type string, card_type string, "
                 "dt date, price double, currency string")
REPORT_SCHEMA = "feed string, landed bigint, accepted bigint, rejected bigint, loaded boolean"


class FeedRejectedError(RuntimeError):
    """Feeds had too many bad records, so their staging tables keep their old rows."""


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _filled(column: Column) -> Column:
    """A value that isn't blank, else null."""
    return F.nullif(F.trim(column), F.lit(""))


def _parsed_once(value: Column) -> Column:
    """A parsed line as a row generated from it. Spark moves a filter on a plain column's
    fields below it, where each line is parsed again for every field in the condition."""
    return F.explode_outer(F.array(value))


def parse_cards(lines: DataFrame, schema: StructType) -> DataFrame:
    """JSON lines as catalogue rows, each field read by its path, with ``bad`` and the ``value`` itself.

    A record is bad if it is no JSON object, or if its release date or a modifier can't be read.
    """
    parsed = lines.select("value", _parsed_once(F.try_parse_json("value")).alias("doc"))
    is_object = F.coalesce(F.schema_of_variant("doc").startswith("OBJECT"), F.lit(False))
    fields = [F.try_variant_get("doc", f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in schema.fields]
    rows = parsed.select("value", is_object.alias("is_object"), *fields)
    unread = [_filled(F.col("released_at")).isNotNull() & F.try_to_date(F.trim("released_at"), "yyyy-MM-dd").isNull()]
    unread += [_filled(F.col(n)).isNotNull() & signed_int(n).isNull() for n in ("life_modifier", "hand_modifier")]
    return rows.withColumn("bad", reduce(Column.__or__, unread, ~F.col("is_object"))).drop("is_object")


def _parse_csv(lines: DataFrame, names: list[str]) -> DataFrame:
    """CSV lines as text columns, headers left out; ``bad`` are those with other than ``names`` fields."""
    schema = ", ".join(f"`{n}` string" for n in [*names, "_corrupt"])
    row = F.from_csv("value", F.lit(schema), {"escape": '"', "columnNameOfCorruptRecord": "_corrupt"})
    rows = lines.where(F.col("value") != ",".join(names)).select("value", _parsed_once(row).alias("r"))
    bad = F.col("r").isNull() | F.col("r._corrupt").isNotNull() | (F.col("value") == "")
    return rows.select("value", *[F.nullif(F.col(f"r.{n}"), F.lit("")).alias(n) for n in names], bad.alias("bad"))


def parse_printings(lines: DataFrame) -> DataFrame:
    return _parse_csv(lines, _names(PRINTINGS_SCHEMA))


def parse_prices(lines: DataFrame) -> DataFrame:
    """Price lines; those without a ``yyyy-MM-dd`` date, or whose price is no number, are bad too."""
    rows = _parse_csv(lines, _names(PRICES_SCHEMA))
    dt, price = F.try_to_date("dt", "yyyy-MM-dd"), F.col("price").try_cast("double")
    bad = F.col("bad") | dt.isNull() | (F.col("price").isNotNull() & price.isNull())
    return rows.withColumn("bad", bad).withColumns({"dt": dt, "price": price})


@dataclass(frozen=True)
class Feed:
    """Where a feed is staged, how its lines are read, and how good records become staged rows."""

    table: str
    parse: Callable[[DataFrame], DataFrame]
    shape: Callable[[DataFrame], DataFrame]


def card_feeds(card_schema: StructType) -> dict[str, Feed]:
    return {
        "cards": Feed("staging_cards", lambda lines: parse_cards(lines, card_schema), c.stage_cards),
        "printings": Feed("staging_prints", parse_printings, lambda rows: rows.select(_names(PRINTINGS_SCHEMA))),
        "prices": Feed("staging_prices", parse_prices, lambda rows: rows.select(_names(PRICES_SCHEMA))),
    }


def stage_feed(wh: Warehouse, feed: Feed, path: str, extra: Sequence[str] = (), budget: int = REJECT_BUDGET) -> tuple[int, int, int, bool]:
    """Stage one feed; returns its landed, accepted and rejected records and whether it was loaded."""
    wh.require(NS, feed.table)
    lines = wh.spark.read.text(path)
    if extra:
        lines = lines.unionByName(wh.spark.createDataFrame([(record,) for record in extra], "value string"))
    records = feed.parse(lines)
    landed, rejected = records.agg(F.count(F.lit(1)), F.count_if("bad")).first()
    aside = records.where("bad").select("value") if rejected else wh.spark.createDataFrame([], "value string")
    wh.replace(NS, feed.table.replace("staging", "rejected"), aside)
    loaded = rejected < budget
    if loaded:
        wh.replace(NS, feed.table, feed.shape(records.where("not bad").drop("bad", "value")))
    return landed, landed - rejected, rejected, loaded


def stage_card_feeds(wh: Warehouse, paths: Mapping[str, str], card_schema: StructType,
                     extra: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Stage each feed of ``paths`` by itself; returns what every load took and refused.

    ``paths`` names the landed files of ``cards``, ``printings`` and ``prices``;
    ``extra`` adds raw records to them.
    """
    feeds = card_feeds(card_schema)
    rows = [(name, *stage_feed(wh, feeds[name], path, (extra or {}).get(name, ()))) for name, path in paths.items()]
    return wh.spark.createDataFrame(rows, REPORT_SCHEMA)


def require_loaded(report: DataFrame) -> DataFrame:
    """Raise an error that names the feeds that were not loaded, if any; else return the report."""
    refused = [f"{r.feed} ({r.rejected} of {r.landed} records rejected)" for r in report.where("not loaded").collect()]
    if refused:
        raise FeedRejectedError("not loaded: " + ", ".join(refused))
    return report
