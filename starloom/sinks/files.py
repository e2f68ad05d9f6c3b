"""File writers for lake tables and landed feeds."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame

from starloom.session import join_path, path_exists, spread_partitioned_write


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet table."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Replace a Parquet table partitioned by ``columns``.

    Rows are rebalanced on the partition columns first, so each directory is
    written by a few tasks instead of every task opening a file in every directory.
    """
    with spread_partitioned_write(df.sparkSession):
        df.hint("rebalance", *columns).write.mode("overwrite").partitionBy(*columns).parquet(path)


def write_csv_quoted(df: DataFrame, path: str, single_file: bool = True) -> None:
    """CSV with a header and every field quoted, UTF-8.

    ``single_file`` writes one part file, for consumers that expect one file per
    extract. The rows are computed in parallel and shuffled to one writing task
    (``repartition(1)``, not ``coalesce(1)``, which would pull the whole upstream
    computation into that task); use it only for extracts read as a single file.
    """
    out = df.repartition(1) if single_file else df
    (out.write.mode("overwrite").option("header", "true").option("quoteAll", "true")
     .option("escape", '"').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def write_csv_gzip(df: DataFrame, path: str) -> None:
    """Gzipped CSV with a header (many part files)."""
    (df.write.mode("overwrite").option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("compression", "gzip").csv(path))


def write_jsonl_gzip(df: DataFrame, path: str) -> None:
    """Gzipped JSON lines, one UTF-8 object per row, null fields written as null."""
    (df.write.mode("overwrite").option("compression", "gzip")
     .option("ignoreNullFields", "false").json(path))


def land_snapshot_once(df: DataFrame, path: str, writer=write_jsonl_gzip) -> bool:
    """Write a dated snapshot unless a complete one is already there.

    Completeness is Spark's ``_SUCCESS`` marker: a folder without it is an
    interrupted write and is rewritten whole. Returns True when it wrote.
    """
    spark = df.sparkSession
    if path_exists(spark, join_path(path, "_SUCCESS")):
        return False
    writer(df, path)
    return True
