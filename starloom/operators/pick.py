"""One row per key, chosen by an ordering: first seen, latest, or a fixed version.

Each pick is a grouped aggregate (``min_by``/``max_by`` over a struct), so Spark
combines rows map-side before the shuffle: a key that holds a third of all rows
reaches the reducer as one partial row per map task, never as one huge group.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str] | None, latest: bool) -> DataFrame:
    values = list(values) if values is not None else [c for c in df.columns if c not in keys]
    # Ties on the ordering columns are broken by the values themselves, so the
    # pick never depends on partitioning or arrival order.
    tie = [c for c in values if c not in order]
    ordering = F.struct(*[F.col(c) for c in list(order) + tie])
    payload = F.struct(*[F.col(c) for c in values])
    agg = F.max_by if latest else F.min_by
    return df.groupBy(*keys).agg(agg(payload, ordering).alias("_picked")).select(*keys, *[F.col("_picked." + c).alias(c) for c in values])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str] | None = None) -> DataFrame:
    """Values of each key's first row in ``order`` (ascending)."""
    return _pick(df, keys, order, values, latest=False)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str] | None = None) -> DataFrame:
    """Values of each key's last row in ``order`` (ascending), nulls included."""
    return _pick(df, keys, order, values, latest=True)


def canonical_value(df: DataFrame, key: str, value: str) -> DataFrame:
    """One value per key: the greatest non-null value, null when there is none."""
    return df.groupBy(key).agg(F.max(value).alias(value))
