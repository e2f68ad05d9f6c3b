"""Histories that keep what changed: versions of catalogue cards, and periods of unchanged prices.

Both tables are partitioned by the day on which a row stopped being valid, ``open`` for
those that still are. Adding the newest day rewrites the open rows and writes the ones
it ends; those ended earlier are not touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.sinks import Warehouse

NS = "cards"
OPEN = "open"
SERIES = ["card_id", "online_paper", "store", "price_type", "card_type"]


def _ended(valid_to: Column) -> Column:
    return F.coalesce(valid_to.cast("string"), F.lit(OPEN)).alias("ended")


def _day_before(day: str) -> Column:
    return F.date_sub(F.lit(day).cast("date"), 1)


# ----------------------------------------------------------------------------- card versions
class SnapshotOrderError(ValueError):
    """A catalogue snapshot is older than the last one loaded."""


def add_card_snapshot(wh: Warehouse, catalogue: DataFrame, day: str) -> DataFrame:
    """Add the catalogue as of ``day`` to ``card_versions`` and return that table.

    A version is a card with all its fields over successive snapshots. One that the
    snapshot changes or lacks ends on the day before; a card that comes back starts a
    new version. The last snapshot may be loaded again, also with other contents; older
    ones are refused. Cards are told apart by ``id``; repeated rows count once.
    """
    fields = catalogue.columns
    if not wh.exists(NS, "card_versions"):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in catalogue.schema.fields)
        wh.create_table(NS, "card_versions", f"{columns}, valid_from date, valid_to date, ended string", partition_by=["ended"])
    name = wh.name(NS, "card_versions")
    last = wh.spark.sql(f"SHOW TBLPROPERTIES {name}").where("key = 'last_snapshot'").first()
    if last and day < last["value"]:
        raise SnapshotOrderError(f"the snapshot of {last['value']} is loaded already; {day} comes too late")
    stored = wh.read(NS, "card_versions")
    # Undo what an earlier load of this day has changed: what it began goes, what it ended is open again.
    known = (stored.where((F.col("ended") == OPEN) | (F.col("valid_to") == _day_before(day))).where(F.col("valid_from") < F.lit(day).cast("date"))
             .select(F.struct(*fields).alias("old"), "valid_from"))
    new = catalogue.distinct().select(F.struct(*fields).alias("new"))
    pairs = known.join(new, F.col("old.id") == F.col("new.id"), "full_outer")
    same = F.col("old").eqNullSafe(F.col("new"))
    version = lambda row, start, end: F.struct(row.alias("card"), start.alias("valid_from"), end.cast("date").alias("valid_to"))
    kept = version(F.col("old"), F.col("valid_from"), F.when(~same, _day_before(day)))
    added = F.when(F.col("new").isNotNull() & ~same, version(F.col("new"), F.lit(day).cast("date"), F.lit(None)))
    versions = (pairs.select(F.explode(F.array(F.when(F.col("old").isNotNull(), kept), added)).alias("v")).where("v is not null")
                .select("v.card.*", "v.valid_from", "v.valid_to", _ended(F.col("v.valid_to"))))
    ended = wh.spark.range(1).select(_day_before(day).cast("string")).first()[0]
    wh.replace_partitions(NS, "card_versions", versions, "ended", [OPEN, ended])
    wh.spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('last_snapshot' = '{day}')")
    return wh.read(NS, "card_versions")


def card_versions(stored: DataFrame) -> DataFrame:
    """The stored versions by card and period, with their name and standard legality."""
    return stored.select(F.col("id").alias("card_id"), "valid_from", "valid_to", F.col("name").alias("card_name"),
                         F.col("legalities.standard").alias("standard_legal"))


# ----------------------------------------------------------------------------- price periods
def price_periods(prices: DataFrame) -> DataFrame:
    """Periods of successive equal prices of each series, from one price per series and date.

    ``dates`` lists the dates that have a price. A period lasts until the next one of
    its series begins, whatever dates lack a price.
    """
    series = Window.partitionBy(*SERIES)
    starts = ~F.col("price").eqNullSafe(F.lag("price").over(series.orderBy("dt")))
    numbered = prices.withColumn("starts", starts).withColumn("period", F.count_if("starts").over(series.orderBy("dt")))
    periods = numbered.groupBy(*SERIES, "period").agg(
        F.first("currency").alias("currency"), F.first("price").alias("price"), F.sort_array(F.collect_list("dt")).alias("dates"))
    following = F.lead(F.get("dates", F.lit(0))).over(series.orderBy("period"))
    return (periods.withColumn("valid_to", F.date_sub(following, 1)).withColumn("valid_from", F.get("dates", F.lit(0)))
            .select(*SERIES, "currency", "valid_from", "valid_to", "price", "dates", _ended(F.col("valid_to"))))


def load_price_history(wh: Warehouse, leaves: DataFrame) -> DataFrame:
    """Replace ``price_periods`` by the periods of all ``leaves``; null prices count as none."""
    prices = leaves.where("price is not null and dt is not null").select(*SERIES, "currency", "dt", "price")
    wh.replace(NS, "price_periods", price_periods(prices), partition_by=["ended"])
    return wh.read(NS, "price_periods")


def add_price_date(wh: Warehouse, leaves: DataFrame, day: str) -> DataFrame:
    """Let the prices that ``leaves`` has for ``day`` replace those stored for it, if any; returns ``price_periods``.

    A day after all stored ones changes open periods only. An earlier one may split or
    join periods anywhere, so the table is then worked out anew from the dates it lists.
    """
    date = F.lit(day).cast("date")
    new = leaves.where((F.col("dt") == date) & F.col("price").isNotNull()).select(*SERIES, "currency", "dt", "price")
    if not wh.exists(NS, "price_periods"):
        return load_price_history(wh, new)
    stored = wh.read(NS, "price_periods")
    still = stored.where(F.col("ended") == OPEN)
    newest = still.agg(F.max(F.array_max("dates")) < date).first()[0]
    if newest is False:
        old = stored.select(*SERIES, "currency", F.explode("dates").alias("dt"), "price").where(F.col("dt") != date)
        return load_price_history(wh, old.unionByName(new))
    both = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in SERIES]
    pairs = (still.select(F.struct(*SERIES, "currency", "valid_from", "price", "dates").alias("old"))
             .join(new.select(F.struct("*").alias("new")), both, "full_outer"))
    changed = F.col("old").isNotNull() & F.col("new").isNotNull() & (F.col("old.price") != F.col("new.price"))
    grown = F.when(F.col("new").isNull() | changed, F.col("old.dates")).otherwise(F.array_append("old.dates", date))
    period = lambda side, start, end, dates: F.struct(
        *[F.col(f"{side}.{k}").alias(k) for k in [*SERIES, "currency"]], start.alias("valid_from"), end.cast("date").alias("valid_to"),
        F.col(f"{side}.price").alias("price"), dates.alias("dates"))
    kept = F.when(F.col("old").isNotNull(), period("old", F.col("old.valid_from"), F.when(changed, _day_before(day)), grown))
    begun = F.when(F.col("old").isNull() | changed, period("new", date, F.lit(None), F.array(date)))
    periods = pairs.select(F.explode(F.array(kept, begun)).alias("p")).where("p is not null").select("p.*")
    wh.replace_partitions(NS, "price_periods", periods.select("*", _ended(F.col("valid_to"))))
    return wh.read(NS, "price_periods")


def price_changes(stored: DataFrame) -> DataFrame:
    """The stored periods with the number of prices in each."""
    return stored.select(*SERIES, "currency", "valid_from", "valid_to", "price", F.size("dates").cast("bigint").alias("days"))
