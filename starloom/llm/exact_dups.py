"""Exact duplicates of incoming documents against immutable snapshots.

A snapshot is a table of distinct text digests with static filters beside it.
An incoming batch is first grouped by itself. Its distinct digests then pass
the snapshot's filters, and only those that may be known are joined with the
snapshot's exact buckets, so new texts never meet the stored ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import fuse_filter
from starloom.session import checkpoint_dir

# Distinct digests that one filter covers, and so one task reads.
FILTER_KEYS = 1 << 15


@dataclass
class Snapshot:
    """``groups`` has one row for each distinct text: digest, n_bytes, keep_id, size."""

    groups: DataFrame
    filters: DataFrame
    shards: int


def text_digests(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, digest, n_bytes`` of each text with runs of white space as one space.

    Null counts as empty. Length and SHA-256 stand for the bytes in every later comparison.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("n_bytes"))


def grouped(digests: DataFrame) -> DataFrame:
    """One row for each distinct text of a batch, with its smallest id and number of documents."""
    return digests.groupBy("digest", "n_bytes").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("size"))


def snapshot(groups: DataFrame) -> Snapshot:
    """Freeze grouped digests and build a filter for each shard of them."""
    groups = groups.checkpoint()
    shards = groups.count() // FILTER_KEYS + 1

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        made = fuse_filter.build(rows["key"].to_numpy().view(np.uint64))
        return pd.DataFrame({"shard": [key[0]], "seed": [made.seed], "segment": [made.segment], "cells": [made.cells.tobytes()]})

    filters = (_sharded(groups, shards).select("shard", "key").groupBy("shard")
               .applyInPandas(build, "shard long, seed long, segment long, cells binary"))
    return Snapshot(groups, filters.checkpoint(), shards)


def _sharded(groups: DataFrame, shards: int) -> DataFrame:
    key = F.xxhash64("digest")
    return groups.withColumns({"key": key, "shard": F.pmod(F.shiftrightunsigned(key, 20), F.lit(shards))})


def known(groups: DataFrame, past: Snapshot) -> DataFrame:
    """Texts of a batch that the snapshot holds: ``digest, n_bytes, keep_id, past_size, new_size``."""

    def screen(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        passed = np.zeros(len(rows), dtype=bool)
        for f in filters.itertuples():
            cells = np.frombuffer(f.cells, dtype=np.uint8)
            passed |= fuse_filter.FuseFilter(f.seed, f.segment, cells).may_hold(rows["key"].to_numpy().view(np.uint64))
        return rows.loc[passed, ["digest", "n_bytes", "size"]]

    maybe = (_sharded(groups, past.shards).groupBy("shard").cogroup(past.filters.groupBy("shard"))
             .applyInPandas(screen, "digest binary, n_bytes int, size long"))
    return (maybe.withColumnRenamed("size", "new_size")
            .join(past.groups.withColumnRenamed("size", "past_size"), ["digest", "n_bytes"]))


def exact_duplicates(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``doc_id, digest, keep_id, group_size, kept`` for every row of both tables.

    Both have ``doc_id`` and ``text``. Of equal texts the stored row stays, or
    the smallest id among rows that arrived together. Either table may be empty.
    """
    checkpoint_dir(stored.sparkSession)
    old, new = text_digests(stored).checkpoint(), text_digests(incoming).checkpoint()
    past, batch = snapshot(grouped(old)), grouped(new).checkpoint()
    seen = known(batch, past).checkpoint()
    keys = ["digest", "n_bytes"]
    met = seen.select(*keys, F.col("new_size").alias("more"))
    fresh = batch.join(seen.select(*keys), keys, "anti")
    groups = (past.groups.join(met, keys, "left")
              .select(*keys, "keep_id", (F.col("size") + F.coalesce("more", F.lit(0))).alias("group_size"))
              .union(fresh.select(*keys, "keep_id", "size")))
    return (old.union(new).join(groups, keys)
            .select("doc_id", "digest", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept")))


def halves(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a table at the middle of its ids: the first half as stored, the second as arriving."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    later = F.coalesce(F.col("doc_id") > ((low or 0) + (high or 0)) // 2, F.lit(False))
    return docs.where(~later), docs.where(later)


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact copies in ``documents``, its later half arriving after a snapshot of the earlier one."""
    found = exact_duplicates(*halves(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
