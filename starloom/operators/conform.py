"""Conform loosely typed rows to a target schema, and budget the rows that do not fit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.cleanse import conform_column


def _schema(df: DataFrame, schema: StructType | str) -> StructType:
    return df.sparkSession.createDataFrame([], schema).schema if isinstance(schema, str) else schema


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select the target columns by name (case-sensitive), each cast to its target type.

    Columns missing from ``df`` come back null; values that do not fit their type
    become null (see ``conform_column``).
    """
    target = _schema(df, schema)
    present = set(df.columns)
    cols = []
    for f in target.fields:
        typ = f.dataType.simpleString()
        src = F.col(f"`{f.name}`") if f.name in present else F.lit(None)
        cols.append(conform_column(src, typ).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def conform_failures(df: DataFrame, schema: StructType | str) -> Column:
    """True for rows where a non-empty source value did not fit its target type."""
    target = _schema(df, schema)
    present = set(df.columns)
    bad = F.lit(False)
    for f in target.fields:
        if f.name not in present:
            continue
        src = F.col(f"`{f.name}`")
        filled = src.isNotNull() & (F.trim(src.cast("string")) != F.lit(""))
        bad = bad | (filled & conform_column(src, f.dataType.simpleString()).isNull())
    return bad


class RejectBudgetError(RuntimeError):
    """A load rejected at least its budget of rows."""

    def __init__(self, rejected: int, budget: int):
        super().__init__(f"{rejected} rejected rows reach the budget of {budget}")
        self.rejected = rejected


def split_rejects(df: DataFrame, rejected: Column, budget: int) -> tuple[DataFrame, int]:
    """Count rejected rows; raise at ``budget`` or more, else return the accepted rows.

    The count is one aggregate; nothing is written before it, so a failed load
    leaves its target untouched.
    """
    flagged = df.withColumn("_rejected", rejected)
    count = flagged.agg(F.count_if(F.col("_rejected"))).first()[0]
    if count >= budget:
        raise RejectBudgetError(count, budget)
    return flagged.where(~F.col("_rejected")).drop("_rejected"), count
