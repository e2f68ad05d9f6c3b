"""Load modes as pure functions ``(target, batch) -> new contents``.

Each returns the full new contents of a table; the caller writes it (see
``starloom.sinks.warehouse``), cutting lineage first when the target is read.
Where the result depends on arrival order, callers pass ``order`` columns.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.pick import first_per_key, last_per_key


def load_append(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Every target row plus every batch row; nothing is deduplicated."""
    return target.unionByName(batch)


def load_full_refresh(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The batch replaces the table."""
    return batch


def load_delete_insert(target: DataFrame, batch: DataFrame, key: str | None) -> DataFrame:
    """Delete target rows whose key is in the batch, then insert the whole batch.

    A null key deletes nothing and null-key target rows are kept. With no key the
    batch is appended.
    """
    if key is None:
        return load_append(target, batch)
    keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    return target.join(keys, key, "left_anti").unionByName(batch)


def load_insert_ignore(target: DataFrame, batch: DataFrame, key: str, order: Sequence[str],
                       values: Sequence[str]) -> DataFrame:
    """The first row ever seen for a key wins, within and across batches.

    ``order`` ranks batch rows; target rows never change.
    """
    first = first_per_key(batch.where(F.col(key).isNotNull()), [key], order, values)
    new = first.join(target.select(key), key, "left_anti")
    return target.unionByName(new.select(*target.columns))


def load_upsert_columns(target: DataFrame, batch: DataFrame, key: str, order: Sequence[str],
                        keep: Sequence[str], update: Sequence[str]) -> DataFrame:
    """Upsert where ``update`` columns take the batch's last value (even null) and
    ``keep`` columns keep their first value: the target's, else the batch's first row.

    Presence of a key on each side is tracked by a flag, not by ``coalesce``, so a
    null last value still replaces a stored one.
    """
    rows = batch.where(F.col(key).isNotNull())
    firsts = first_per_key(rows, [key], order, list(keep))
    lasts = last_per_key(rows, [key], order, list(update))
    b = firsts.join(lasts, key).withColumn("_in_batch", F.lit(True))
    t = target.withColumn("_in_target", F.lit(True))
    joined = t.alias("t").join(b.alias("b"), key, "full_outer")
    cols = [F.col(key)]
    for c in target.columns:
        if c == key:
            continue
        if c in update:
            cols.append(F.when(F.col("b._in_batch"), F.col("b." + c)).otherwise(F.col("t." + c)).alias(c))
        else:
            cols.append(F.when(F.col("t._in_target"), F.col("t." + c)).otherwise(F.col("b." + c)).alias(c))
    return joined.select(*cols)


def load_last_write_wins(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """A repeated key is replaced: the batch's last row per key, else the stored row."""
    values = [c for c in target.columns if c not in keys]
    latest = last_per_key(batch, list(keys), order, values)
    batch_keys = latest.select(*[F.col(k).alias("_k_" + k) for k in keys])
    same = None
    for k in keys:
        c = target[k].eqNullSafe(batch_keys["_k_" + k])
        same = c if same is None else same & c
    kept = target.join(batch_keys, same, "left_anti")
    return kept.unionByName(latest.select(*target.columns))


def replace_day(target: DataFrame, batch: DataFrame, day_column: str, day: str) -> DataFrame:
    """Stored rows of other days plus the batch rows for ``day``; an empty batch empties the day."""
    d = F.to_date(F.lit(day))
    return target.where(~F.col(day_column).eqNullSafe(d)).unionByName(batch.where(F.col(day_column) == d))
