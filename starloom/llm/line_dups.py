"""Removal of lines that an earlier document already holds, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def repeated_line_runs(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Return ``doc_id, dropped`` for each document that repeats a line of an earlier one.

    ``docs`` has ``doc_id`` and ``text``; ids must be unique, as documents that share
    one would lose each other's lines. Lines end at a line feed. A line's key
    is the line without outer white space and with A-Z in lower case. A key of
    ``min_chars`` characters or more that several documents hold stays in the
    document with the smallest id only, wherever it stands there. ``dropped``
    is the complement of a keep bitmap, run-length coded: sorted structs of the
    ``first`` and ``last`` dropped line, counted from 0.

    Keys travel as two 64-bit hashes. The first holder of a key is an aggregate
    that combines before the shuffle, and the join behind it can be split, so a
    line that a third of all documents share doesn't end up in one task.
    """
    line = F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("pos", "line")
    key = F.translate(F.btrim("line", F.lit(SPACES)), UPPER, LOWER)
    lines = (docs.select("doc_id", line).select("doc_id", "pos", key.alias("key"))
             .where(F.char_length("key") >= min_chars)
             .select("doc_id", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    first = (lines.groupBy("h1", "h2").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last"))
             .where("holder < last").drop("last"))
    later = lines.join(first, ["h1", "h2"]).where("doc_id > holder").select("doc_id", "pos").distinct()
    in_order = Window.partitionBy("doc_id").orderBy("pos")
    return (later.withColumn("run", F.col("pos") - F.row_number().over(in_order))
            .groupBy("doc_id", "run").agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
            .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("dropped")))


def without_runs(text: Column, dropped: Column) -> Column:
    """``text`` without the dropped runs of lines, in time linear in its length."""
    lines = F.split(text, "\n", -1)
    start = lambda i: F.when(i == 0, 0).otherwise(F.get(dropped, i - 1)["last"] + 1)
    end = lambda i: F.coalesce(F.get(dropped, i)["first"], F.size(lines))
    kept = F.transform(F.sequence(F.lit(0), F.size(dropped)), lambda i: F.slice(lines, start(i) + 1, end(i) - start(i)))
    return F.array_join(F.flatten(kept), "\n")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Return ``doc_id, n_lines, n_dropped, dropped, text`` for every row, ``text`` being what is left.

    A null or empty text is one empty line. See ``repeated_line_runs`` for the rule.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    runs = repeated_line_runs(docs, min_chars)
    lost = F.aggregate("dropped", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    return docs.join(runs, "doc_id", "left").select(
        "doc_id",
        F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"),
        F.coalesce(lost, F.lit(0)).cast("long").alias("n_dropped"),
        "dropped",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(without_runs(F.col("text"), F.col("dropped"))).alias("text"))


def line_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines dropped from each of ``documents`` and a digest of the text that stays."""
    kept = drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"), "dropped")
