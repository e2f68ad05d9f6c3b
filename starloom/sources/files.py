"""File sources: JSON-lines trees, JSON arrays, CSV folders, lake tables and dated slices."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_json_tree(spark: SparkSession, root: str, schema: StructType | str | None = None) -> DataFrame:
    """Every ``*.json`` file at any depth under ``root``, one record per line."""
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(root)


def read_json_glob(spark: SparkSession, pattern: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines matched by a fixed-depth glob, with a declared or inferred schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(pattern)


def read_json_by_name(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """JSON lines whose keys fill the columns of the same name (case-sensitive), as text.

    Every value is read as a string, so quoted numbers and stray types never null
    a whole record; conform the result to its target types afterwards
    (``starloom.operators.conform.conform_to_schema``).
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).json(path)


def read_json_paths(spark: SparkSession, path: str, columns: list[tuple[str, str, str]]) -> DataFrame:
    """JSON lines (any compression) mapped by path: the n-th ``(name, path, type)`` fills column ``name``.

    Each line is parsed once into a VARIANT; each path (``$.a.b``, ``$.list[0]``)
    is read with ``try_variant_get``, so a missing or mistyped value is null
    without rejecting the line.
    """
    from pyspark.sql import functions as F

    text = spark.read.text(path).select(F.try_parse_json("value").alias("_doc"))
    return text.select(*[F.try_variant_get("_doc", p, t).alias(n) for n, p, t in columns])


def read_json_array(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """One row per element of a JSON array document; fields absent from an element are null."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def read_csv_files(spark: SparkSession, folder: str, schema: StructType | str | None = None) -> DataFrame:
    """CSV files with a header; a quoted field may hold commas and doubled quotes."""
    reader = spark.read.option("header", "true").option("escape", '"').option("encoding", "UTF-8")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(folder)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str,
                   corrupt_column: str | None = None) -> DataFrame:
    """CSV (compressed by extension) read by position into a declared schema.

    With ``corrupt_column`` the schema must carry that string column; rows whose
    field count differs from the schema keep their raw text there.
    """
    reader = (spark.read.schema(schema).option("header", "true").option("escape", '"')
              .option("mode", "PERMISSIVE"))
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.csv(path)


def read_lake_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet lake table; directory partition columns come back as columns."""
    return spark.read.parquet(path)


def read_dated_slice(df: DataFrame, path_column: str, run_date: str, template: str) -> DataFrame:
    """Rows that came from the file of one run date.

    ``template`` is a path pattern with ``{YYYY}``, ``{MM}`` and ``{DD}`` holes, for
    example ``log_data/{YYYY}/{MM}/{YYYY}-{MM}-{DD}-events.json``. The filter is an
    equality on a plain column, so it reaches the Parquet scan.
    """
    from pyspark.sql import functions as F

    yyyy, mm, dd = run_date.split("-")
    name = template.replace("{YYYY}", yyyy).replace("{MM}", mm).replace("{DD}", dd)
    return df.where(F.col(path_column) == F.lit(name))


def query_tables(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ad hoc SQL over DataFrames bound to names for this one statement."""
    return spark.sql(sql, **dict(tables))
