"""Join variants used to match plays to songs and feeds to each other.

None forces a physical strategy: adaptive execution broadcasts a side when its
measured size is small and splits skewed partitions of a large one.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _eq(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]], fold=None) -> Column:
    cond = None
    for lc, rc in pairs:
        a, b = left[lc], right[rc]
        if fold is not None:
            a, b = fold(a), fold(b)
        c = a == b
        cond = c if cond is None else cond & c
    return cond


def lookup_first_match(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]],
                       pick: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Left join to at most one right row per match key: the lowest in ``order``.

    The right side is first reduced to one row per match key, so every left row
    yields exactly one output row; a miss gives nulls in ``pick``.
    """
    rkeys = [rc for _, rc in pairs]
    ordering = F.struct(*[F.col(c) for c in list(order) + [c for c in pick if c not in order]])
    present = None
    for k in rkeys:
        present = F.col(k).isNotNull() if present is None else present & F.col(k).isNotNull()
    reduced = (right.where(present)
               .groupBy(*rkeys).agg(F.min_by(F.struct(*[F.col(c) for c in pick]), ordering).alias("_m"))
               .select(*[F.col(k).alias("_r_" + k) for k in rkeys], *[F.col("_m." + c).alias(c) for c in pick]))
    cond = None
    for lc, rc in pairs:
        c = left[lc] == reduced["_r_" + rc]
        cond = c if cond is None else cond & c
    return left.join(reduced, cond, "left").drop(*["_r_" + k for k in rkeys])


def join_case_insensitive(left: DataFrame, right: DataFrame, text_pairs: Sequence[tuple[str, str]],
                          exact_pairs: Sequence[tuple[str, str]], how: str = "inner") -> DataFrame:
    """Join on lower-cased text (Unicode, no trimming) and exact other columns; may fan out."""
    cond = _eq(left, right, text_pairs, fold=F.lower)
    if exact_pairs:
        cond = cond & _eq(left, right, exact_pairs)
    return left.join(right, cond, how)


def join_rounded(left: DataFrame, right: DataFrame, text_pairs: Sequence[tuple[str, str]],
                 number_pairs: Sequence[tuple[str, str]], how: str = "left") -> DataFrame:
    """Case-sensitive text join with numbers compared after rounding half away from zero."""
    cond = _eq(left, right, text_pairs)
    for lc, rc in number_pairs:
        cond = cond & (F.round(left[lc].cast("decimal(38,9)"), 0) == F.round(right[rc].cast("decimal(38,9)"), 0))
    return left.join(right, cond, how)


def semi_match(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows whose key occurs in ``keys``."""
    return df.join(keys, on, "left_semi")


def anti_match(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows whose key does not occur in ``keys``; null keys never match, so they stay."""
    return df.join(keys, on, "left_anti")
