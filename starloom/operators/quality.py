"""Data-quality checks, constraint reports and duplicate counts.

A table's row, null and unique checks come from one pass over it (one more for
each further unique column) and form a small report table ``(table_name,
check_name, column_name, observed, passed)``; only that reaches the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

CHECK_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("check_name", StringType()),
    StructField("column_name", StringType()), StructField("observed", LongType()),
    StructField("passed", BooleanType()),
])


class QualityCheckError(RuntimeError):
    """Raised when one or more quality checks fail; the message names them."""


@dataclass
class SuiteSpec:
    """Which checks to run: row counts per table, null and unique checks per column."""

    has_rows: Sequence[str]
    not_null: Sequence[tuple[str, str]]
    unique: Sequence[tuple[str, str]] = field(default_factory=list)


def check_sql(spark: SparkSession, query: str, **tables: DataFrame) -> bool:
    """Run a check query: it passes when the first cell of the first row is true or above 0.

    Raises when the query returns no row or a null first cell.
    """
    rows = spark.sql(query, **tables).limit(1).collect()
    if not rows or rows[0][0] is None:
        raise QualityCheckError(f"check returned no value: {query}")
    value = rows[0][0]
    return bool(value) if isinstance(value, bool) else value > 0


def _table_checks(df: DataFrame, table: str, rows: bool, filled: Sequence[str], unique: Sequence[str]) -> DataFrame:
    """The checks of one table: counts per value of the first unique column serve all others too."""
    nulls = [F.count_if(F.col(c).isNull()).alias(f"nulls_{i}") for i, c in enumerate(filled)]
    counts = [F.count(F.lit(1)).alias("n"), *nulls]
    if unique:
        value = F.col(unique[0])
        counted = df.groupBy(value.alias("value")).agg(*counts)
        counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counted.columns[1:]]
        df, counts = counted, counts + [F.count_if((F.col("n") > 1) & F.col("value").isNotNull()).alias("repeated")]
    checks = [("has_rows", "", "n")] * rows + [("not_null", c, f"nulls_{i}") for i, c in enumerate(filled)]
    checks += [("unique", c, "repeated") for c in unique[:1]]
    found = [F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.lit(column).alias("column_name"),
                      F.col(source).cast("bigint").alias("observed"),
                      (F.col(source) > 0 if check == "has_rows" else F.col(source) == 0).alias("passed"))
             for check, column, source in checks]
    return df.agg(*counts).select(F.inline(F.array(*found)))


def quality_report(tables: Mapping[str, DataFrame], spec: SuiteSpec) -> DataFrame:
    """The checks of ``spec`` as one report DataFrame (lazy)."""
    names = dict.fromkeys([*spec.has_rows, *(t for t, _ in spec.not_null), *(t for t, _ in spec.unique)])
    parts = []
    for t in names:
        unique = [c for name, c in spec.unique if name == t]
        parts.append(_table_checks(tables[t], t, t in spec.has_rows, [c for name, c in spec.not_null if name == t], unique[:1]))
        parts += [_table_checks(tables[t], t, False, [], [c]) for c in unique[1:]]
    return reduce(DataFrame.unionByName, parts)


def require_passed(report: DataFrame) -> DataFrame:
    """Raise an error that names the failed checks of ``report``, if any; else return it."""
    failed = [f"{r.check_name}({r.table_name}{'.' + r.column_name if r.column_name else ''})={r.observed}"
              for r in report.where("not passed").collect()]
    if failed:
        raise QualityCheckError("failed quality checks: " + ", ".join(sorted(failed)))
    return report


def run_quality_suite(spark: SparkSession, tables: Mapping[str, DataFrame], spec: SuiteSpec,
                      raise_on_failure: bool = True) -> DataFrame:
    """Evaluate the suite once, raise naming the failed checks, and return the report."""
    report = spark.createDataFrame([tuple(r) for r in quality_report(tables, spec).collect()], CHECK_SCHEMA)
    return require_passed(report) if raise_on_failure else report


VIOLATION_SCHEMA = "table_name string, constraint_type string, column_name string, key_value string, rows bigint"


def constraint_violations(tables: Mapping[str, DataFrame], primary_keys: Mapping[str, str],
                          foreign_keys: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Rows breaking declared constraints, one row per violation group.

    ``primary_keys`` maps table → key column (non-null and unique);
    ``foreign_keys`` lists ``(table, column, parent_table, parent_column)``; null
    foreign keys pass.
    """
    parts = []
    for t, c in primary_keys.items():
        # One count per key value serves both checks: the null key is one group
        # (its count is the not-null breach), and the shared shuffle is reused.
        per_key = tables[t].groupBy(c).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(per_key.where(F.col(c).isNull())
                     .select(F.lit(t).alias("table_name"), F.lit("not_null").alias("constraint_type"),
                             F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("key_value"), "rows"))
        parts.append(per_key.where(F.col(c).isNotNull() & (F.col("rows") > 1))
                     .select(F.lit(t).alias("table_name"), F.lit("primary_key").alias("constraint_type"),
                             F.lit(c).alias("column_name"), F.col(c).cast("string").alias("key_value"), "rows"))
    for t, c, pt, pc in foreign_keys:
        child = tables[t].where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("rows"))
        parent = tables[pt].select(F.col(pc).alias(c)).where(F.col(c).isNotNull()).distinct()
        parts.append(child.join(parent, c, "left_anti")
                     .select(F.lit(t).alias("table_name"), F.lit("foreign_key").alias("constraint_type"),
                             F.lit(c).alias("column_name"), F.col(c).cast("string").alias("key_value"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "constraint_type", "column_name", "key_value", F.col("rows").cast("bigint"))


def duplicate_surplus(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows minus distinct value combinations of ``columns`` (all by default), nulls equal.

    One grouped aggregate with map-side combining; a group of copies holding a
    third of the rows collapses before the shuffle.
    """
    cols = list(columns) if columns is not None else df.columns
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("surplus")))


def repeated_keys(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring in two or more rows, with their count ``n``."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2).select(F.col(column).cast("string").alias("key_value"), F.col("n").cast("bigint")))


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
