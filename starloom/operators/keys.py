"""Surrogate keys: dense 1..n numbering in a stated order without a single-partition sort."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import checkpoint_dir

_PARTITION_SHIFT = 1 << 33  # monotonically_increasing_id puts the partition id above bit 33


def sequence_key(df: DataFrame, order: Sequence[str | Column], name: str, start: int = 1,
                 partitions: int | None = None) -> DataFrame:
    """Add ``name`` numbering rows ``start, start+1, ...`` in ``order``.

    Rows are range-partitioned on the ordering and sorted within each partition;
    each row's position inside its partition comes from
    ``monotonically_increasing_id``. The tagged rows are checkpointed to the
    shared checkpoint folder, so the partition counts and the positions come from
    one materialisation (range bounds are sampled, and a recomputation could
    draw others). A per-partition count (one row per partition, so its size is
    bounded by ``partitions``) gives each partition its offset, which is
    broadcast back. No step gathers the data into one task.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(*[partitions] * bool(partitions), *order_cols).sortWithinPartitions(*order_cols)
    tagged = (ranged.withColumn("_seq_part", F.spark_partition_id())
              .withColumn("_seq_pos", F.monotonically_increasing_id()
                          - F.spark_partition_id().cast("bigint") * F.lit(_PARTITION_SHIFT))
              .checkpoint(eager=True))
    counts = tagged.groupBy("_seq_part").agg(F.count(F.lit(1)).alias("_seq_n"))
    offsets = counts.select(
        "_seq_part",
        F.coalesce(F.sum("_seq_n").over(Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_seq_off"))
    return (tagged.join(F.broadcast(offsets), "_seq_part")
            .withColumn(name, F.col("_seq_off") + F.col("_seq_pos") + F.lit(start))
            .drop("_seq_part", "_seq_pos", "_seq_off"))


def adjacent_values(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str],
                    direction: str = "prev", partitions: int | None = None) -> DataFrame:
    """Add the previous (or next) row's ``key`` and ``columns`` in (key, order) order.

    Equivalent to ``lag``/``lead`` over ``Window.partitionBy(key).orderBy(order)``
    but safe when one key holds a large share of the rows: rows are
    range-partitioned on (key, order), so a heavy key spreads over many
    partitions; each partition computes its own neighbours, and the rows at
    partition edges take theirs from the nearest non-empty neighbouring
    partition, found in a table of one row per partition that is broadcast.
    New columns are ``adj_key`` and ``adj_<column>`` (null when the neighbour
    has another key or there is none).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    sort = [F.col(key)] + [F.col(c) for c in order]
    ranged = (df.repartitionByRange(*[partitions] * bool(partitions), *sort).sortWithinPartitions(*sort)
              .withColumn("_adj_part", F.spark_partition_id())
              .checkpoint(eager=True))
    fetch = F.lag if direction == "prev" else F.lead
    within = Window.partitionBy("_adj_part").orderBy(*sort)
    payload = F.struct(F.col(key).alias("k"), *[F.col(c).alias(c) for c in columns])
    local = ranged.withColumn("_adj", fetch(payload, 1).over(within))
    ordering = F.struct(*sort)
    edge_pick = F.max_by if direction == "prev" else F.min_by
    edges = ranged.groupBy("_adj_part").agg(edge_pick(payload, ordering).alias("_edge"))
    step = Window.orderBy("_adj_part")
    carried = edges.select("_adj_part", (F.lag if direction == "prev" else F.lead)("_edge", 1).over(step)
                           .alias("_carried"))
    out = local.join(F.broadcast(carried), "_adj_part", "left")
    adj = F.coalesce(F.col("_adj"), F.col("_carried"))
    same = adj["k"].eqNullSafe(F.col(key))
    return out.select(*df.columns, F.when(same, adj["k"]).alias("adj_key"),
                      *[F.when(same, adj[c]).alias("adj_" + c) for c in columns])
