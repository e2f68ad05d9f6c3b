"""Checks over the raw input tables: counts, repeated keys, duplicates and freshness."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import epoch_millis
from starloom.operators.quality import duplicate_surplus as surplus_of, repeated_keys as repeated_in, row_count
from starloom.operators.rows import union_all
from starloom.plans import cards, sessions
from starloom.session import configure
from starloom.sources import RAW_TABLES, read_table

# Identifying column of each raw table examined for repeats.
KEY_COLUMNS = (("song_catalogue", "song_id"), ("card_catalogue", "id"), ("printings_feed", "edition"),
               ("price_feed", "uuid"))

# Duplicate cases: (table, columns or None for whole rows).
SURPLUS_CASES = (("song_catalogue", None), ("play_log", None), ("play_log", ("sessionId", "itemInSession")),
                 ("event_csv", ("line",)), ("card_catalogue", None),
                 ("card_catalogue", ("name", "set", "collector_number", "lang")))


def _union(parts):
    return union_all(*parts)


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of each raw input table, repeats included."""
    configure(spark)
    return _union([row_count(read_table(spark, base_dir, t)).select(F.lit(t).alias("table_name"), "row_count")
                   for t in RAW_TABLES])


def repeated_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identifying values that occur in two or more rows of their raw table."""
    configure(spark)
    return _union([repeated_in(read_table(spark, base_dir, t), c)
                   .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "key_value", "n")
                   for t, c in KEY_COLUMNS])


def duplicate_surplus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surplus duplicate rows over whole rows and over candidate keys."""
    configure(spark)
    parts = []
    for t, cols in SURPLUS_CASES:
        df = read_table(spark, base_dir, t)
        parts.append(surplus_of(df, cols).select(F.lit(t).alias("table_name"),
                                                 F.lit("all" if cols is None else ",".join(cols)).alias("column_list"),
                                                 "surplus"))
    return _union(parts)


def table_freshness(spark: SparkSession, base_dir: str, run_time: str | None = None,
                    limit_hours: float = 24.0) -> DataFrame:
    """How far each time-bearing raw table lags behind ``run_time`` (UTC, default now).

    play_log: greatest ts; event_csv: greatest ts field of its data lines;
    price_feed: greatest price date at midnight.
    """
    configure(spark)
    run_time = run_time or datetime.utcnow().strftime("%Y-%m-%d %H:%M:%S")
    log = read_table(spark, base_dir, "play_log").agg(F.max(epoch_millis("ts")).alias("latest"))
    ev = (sessions.parse_event_lines(read_table(spark, base_dir, "event_csv"))
          .agg(F.max(epoch_millis(F.col("ts").try_cast("bigint"))).alias("latest")))
    pf = (cards.price_leaves(read_table(spark, base_dir, "price_feed"), distinct=False)
          .agg(F.max("dt").cast("timestamp_ntz").alias("latest")))
    r = F.lit(run_time).cast("timestamp_ntz")
    parts = [df.select(F.lit(n).alias("table_name"), "latest") for n, df in
             (("play_log", log), ("event_csv", ev), ("price_feed", pf))]
    lag = (F.unix_micros(r.cast("timestamp")) - F.unix_micros(F.col("latest").cast("timestamp"))) / F.lit(3.6e9)
    return _union(parts).select("table_name", "latest", lag.alias("lag_hours"),
                                (lag <= F.lit(limit_hours)).alias("fresh"))
