"""Landed raw tables, one Parquet data set per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.session import join_path

# Raw inputs of the two warehouses, as their jobs receive them.
RAW_TABLES = (
    "song_catalogue", "play_log", "event_csv",
    "card_catalogue", "printings_feed", "price_feed",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``base_dir`` (``{base_dir}/{name}.parquet``).

    Parquet keeps filters and column selections pushed into the scan, so callers
    should select only the columns they need.
    """
    return spark.read.parquet(join_path(base_dir, f"{name}.parquet"))
