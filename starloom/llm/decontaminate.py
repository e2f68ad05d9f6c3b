"""Benchmark passages inside training documents, found word window by word window."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import text as tx

# Benchmark text that one broadcast may hold; a larger benchmark is scanned for in several passes.
BROADCAST_BYTES = 8 << 20


class Windows:
    """All word windows of some benchmark items, by hash."""

    def __init__(self, items: list[tuple[str, str]], size: int) -> None:
        self.owners: dict[int, dict[bytes, set[str]]] = {}
        self.lengths: dict[int, np.ndarray] = {}
        found: dict[int, list[np.ndarray]] = {}
        texts = pa.array([text for _, text in items], pa.large_string())
        for first, end, data, starts, ends, firsts, words in hashed_words(texts):
            for i in range(end - first):
                length = int(min(size, firsts[i + 1] - firsts[i]))
                if not length:
                    continue
                at = np.arange(firsts[i], firsts[i + 1] - length + 1)
                hashes = tx.run_hashes(words, at, at + length)
                found.setdefault(length, []).append(hashes)
                for k, h in zip(at, hashes.tolist()):
                    owners = self.owners.setdefault(h, {})
                    owners.setdefault(joined(data, starts, ends, k, length), set()).add(items[first + i][0])
        self.lengths = {length: np.unique(np.concatenate(h)) for length, h in sorted(found.items())}
        self.masks = {length: _low_bits(h) for length, h in self.lengths.items()}

    def hits(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """Positions in ``hashes`` of possible windows; the low bits rule out nearly all others."""
        maybe = np.flatnonzero(self.masks[length][(hashes & np.uint64(0xFFFFF)).astype(np.int64)])
        return maybe[np.isin(hashes[maybe], self.lengths[length])]


def _low_bits(hashes: np.ndarray) -> np.ndarray:
    mask = np.zeros(1 << 20, dtype=bool)
    mask[(hashes & np.uint64(0xFFFFF)).astype(np.int64)] = True
    return mask


def hashed_words(column: pa.Array):
    """Lower-cased bytes, word bounds and word hashes of each slice of a text column."""
    table = tx.alphanumeric_words()
    for first, end, data, offsets in tx.text_slices(column):
        data = tx.lower_ascii(data)
        starts, ends, firsts = tx.word_bounds(data, offsets, table)
        yield first, end, data, starts, ends, firsts, tx.run_hashes(data, starts, ends)


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: int, length: int) -> bytes:
    """The words of one window with one space between them."""
    return b" ".join(data[starts[k] : ends[k]].tobytes() for k in range(first, first + length))


def benchmark_hits(docs: DataFrame, items: DataFrame, size: int = 13) -> DataFrame:
    """Return ``doc_id, n_words, spans, items`` for every row of ``docs (doc_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, without
    the case of A-Z. Every run of ``size`` words of an item (``item_id, text``)
    is a window; an item of fewer words, but not none, is one window. ``spans``
    holds the sorted, merged ranges of document words (``first`` and ``last``,
    from 0) inside any occurrence of a window, ``items`` the sorted ids, as
    strings, of items with such windows. An item without an id counts for
    ``spans`` only. Null texts and an empty benchmark give no hits. Windows found
    by hash are confirmed word for word.
    """
    items = items.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL")
    volume = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = volume // BROADCAST_BYTES + 1
    # Repeated ids are no matter: rows are told apart by id and text, and equal rows have equal results.
    docs = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long"), "text")
    passes = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        passes.append(_scan(docs, [tuple(r) for r in rows], size))
    if parts == 1:
        return passes[0].drop("row")
    found = passes[0]
    for more in passes[1:]:
        found = found.union(more)
    found = (found.groupBy("row", "n_words")
            .agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
            .withColumn("spans", _merged("spans")))
    return docs.select("row", "doc_id").join(found, "row").select("doc_id", "n_words", "spans", "items")


def _merged(spans: str):
    """Merge sorted ranges that overlap or touch."""
    def add(done, span):
        last = F.element_at(done, -1)
        joins = (F.size(done) > 0) & (span["first"] <= F.try_element_at(done, F.lit(-1))["last"] + 1)
        wider = F.struct(last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"))
        return F.when(joins, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(wider))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.array().cast("array<struct<first:int,last:int>>"), add)


def _scan(docs: DataFrame, items: list[tuple[str, str]], size: int) -> DataFrame:
    windows = docs.sparkSession.sparkContext.broadcast(Windows(items, size))

    def scan(batches):
        known = windows.value
        for batch in batches:
            n_words, spans, owners = [], [], []
            for first, end, data, starts, ends, firsts, words in hashed_words(batch.column("text")):
                counts = np.diff(firsts)
                n_words.append(counts)
                rows = [([], set()) for _ in counts]
                for length in known.lengths:
                    at = np.arange(max(0, len(words) - length + 1))
                    at = at[known.hits(length, tx.run_hashes(words, at, at + length))]
                    inside = np.searchsorted(firsts, at, side="right") - 1
                    for k, row, h in zip(at, inside, tx.run_hashes(words, at, at + length).tolist()):
                        if k + length <= firsts[row + 1]:
                            held = known.owners[h].get(joined(data, starts, ends, k, length))
                            if held:
                                rows[row][0].append((int(k - firsts[row]), int(k - firsts[row]) + length - 1))
                                rows[row][1].update(held)
                for found, held in rows:
                    spans.append([{"first": a, "last": b} for a, b in merge(found)])
                    owners.append(sorted(held - {None}))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(np.concatenate([*n_words, np.empty(0, np.int64)])),
                 pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                 pa.array(owners, pa.list_(pa.string()))], ["row", "doc_id", "n_words", "spans", "items"])

    return docs.mapInArrow(scan, "row long, doc_id long, n_words long, spans array<struct<first:int,last:int>>, items array<string>")


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort ranges and merge those that overlap or touch."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def judged(hits: DataFrame, percent: int = 5) -> DataFrame:
    """Add ``n_hit`` and ``contaminated``: some words hit, and at least ``percent`` of all."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return hits.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each of ``documents`` that lie in passages of ``benchmark``."""
    hits = benchmark_hits(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return judged(hits).select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                               F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans")
