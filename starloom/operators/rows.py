"""Row-level operators: projection, filters, distinct rows and stacking."""

from __future__ import annotations

from typing import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Mapping[str, str | Column], constants: Mapping[str, object] | None = None) -> DataFrame:
    """Select and rename columns (``{new_name: source column}``) and add constants."""
    cols = [(F.col(src) if isinstance(src, str) else src).alias(new) for new, src in mapping.items()]
    for name, value in (constants or {}).items():
        cols.append(F.lit(value).alias(name))
    return df.select(*cols)


def filter_equals(df: DataFrame, **values: object) -> DataFrame:
    """Keep rows whose columns equal the given values (all of them)."""
    cond = None
    for name, value in values.items():
        c = F.col(name) == F.lit(value)
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of ``columns`` is null."""
    cond = None
    for name in columns:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def preview_rows(df: DataFrame, n: int = 5, order: Iterable[str] | None = None) -> DataFrame:
    """The first ``n`` rows, by ``order`` when given (planned as a top-k, not a full sort)."""
    return (df.orderBy(*order) if order else df).limit(n)


def filter_not_empty(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose text is neither empty nor null."""
    return df.where(F.col(column).isNotNull() & (F.col(column) != F.lit("")))


def filter_not_in(df: DataFrame, column: str, values: Iterable[object]) -> DataFrame:
    """Drop the listed values; nulls are kept."""
    return df.where(F.col(column).isNull() | ~F.col(column).isin(list(values)))


def distinct_rows(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Whole-row duplicates removed over ``columns`` (all by default); nulls compare equal."""
    return (df.select(*columns) if columns is not None else df).distinct()


def union_all(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
