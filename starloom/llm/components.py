"""Connected components of a link table, computed by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``id, component`` for every id in ``links (a, b)``; a component is its smallest id.

    Each round re-hangs all neighbours of an id on the smallest of them, first
    the larger neighbours and then the smaller ones, until every component is a
    star around its smallest id. Links that are null or join an id to itself
    don't count; repeated links and either direction are fine. Rounds grow with
    the logarithm of the longest chain, and nothing is collected but one number
    a round.
    """
    checkpoint_dir(links.sparkSession)
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
             .distinct().checkpoint())
    before = None
    while (state := _fingerprint(edges)) != before:
        before = state
        edges = _small_star(_large_star(edges)).checkpoint()
    roots = edges.select(F.col("u").alias("id"), F.col("u").alias("component")).distinct()
    return edges.select(F.col("v").alias("id"), F.col("u").alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("v", "u").union(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
    least = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
    return (both.where("u > v").join(least, "v")
            .select(F.col("u").alias("v"), F.col("m").alias("u")).where("v <> u").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("v").agg(F.min("u").alias("m"))
    hung = edges.join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).where("v <> u")
    return hung.union(least.select("v", F.col("m").alias("u"))).distinct()
