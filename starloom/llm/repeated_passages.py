"""Removal of long byte strings that occur more than once in a set of documents.

Every string of the given length has a smallest hash among its short parts, so
equal strings agree on it. Neighbouring strings with one such hash form a
segment, and segments with the same hash are brought together: equal segments
repeat as a whole, and where different ones meet, an induced suffix sort finds
the strings they have in common. Where too much text shares one hash for a
single task, each string is counted by its digest instead. Text that shares no
hash is never moved.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import text as tx
from starloom.llm.induced_sort import repeated_starts
from starloom.session import checkpoint_dir, join_path

# Bytes whose hash places a string; any string that long fixes its own.
PART = 32
# Text that one sorting task should get, and the most that it gets from one place.
TASK_BYTES = 6 << 20
# Digests that a task holds before it passes them on.
DIGESTS = 1 << 16
BETWEEN = np.array([254], np.uint8)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    blocks = np.concatenate((values, np.full(-len(values) % width, 2**64 - 1, np.uint64))).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, first start, number of starts, place and content hash of each segment of the texts.

    The last value tells whether the part that places a segment is in it more
    than once, without which no string of the segment can repeat inside it.
    """
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    starts, width = np.arange(len(data) - PART + 1), length - PART + 1
    parts = tx.run_hashes(data, starts, starts + PART)
    place = _lowest(parts, width)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(place)]
    whole = np.arange(len(place)) + length <= offsets[row + 1]
    turns = (place[1:] != place[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])
    first = np.concatenate(([0], np.flatnonzero(turns) + 1))
    end = np.append(first[1:], len(place))
    first, end = first[whole[first]], end[whole[first]]
    content = tx.run_hashes(data, first, end + length - 1)
    window = np.arange(width)
    leftmost = first + (parts[first[:, None] + window] == place[first, None]).argmax(axis=1)
    rightmost = end + width - 2 - (parts[(end + width - 2)[:, None] - window] == place[first, None]).argmax(axis=1)
    return row[first], first - offsets[row[first]], end - first, place[first].view(np.int64), content.view(np.int64), leftmost < rightmost


def _find_segments(docs: DataFrame, length: int) -> DataFrame:
    def find(batches):
        for batch in batches:
            for first, end, data, offsets in tx.text_slices(batch.column("text")):
                row, start, n, place, content, inner = _segments(data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(row + first)), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)),
                     pa.array(place), pa.array(content), pa.array(inner.astype(bool))], ["row", "start", "n", "place", "content", "inner"])

    return docs.select("row", "text").mapInArrow(find, "row long, start int, n int, place long, content long, inner boolean")


def _cut(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Bytes of the wanted segments, read from their documents."""
    lists = wanted.groupBy("row").agg(F.collect_list(F.struct("start", "n", "place", "content")).alias("parts"))
    part = F.col("part")
    return (docs.select("row", F.encode("text", "UTF-8").alias("text")).join(lists, "row")
            .select("text", F.explode("parts").alias("part"))
            .select(part["place"].alias("place"), part["content"].alias("content"), part["n"].alias("n"),
                    F.substring("text", part["start"] + 1, part["n"] + length - 1).alias("bytes")))


def _common_strings(segments: DataFrame, tasks: int, length: int) -> DataFrame:
    """Runs of starts, in each segment, of strings that another segment of its task has too."""
    def sort(batches):
        held = pa.Table.from_batches(list(batches), schema)
        if not len(held):
            return
        texts = held["bytes"].to_pylist()
        sizes = np.array([len(t) + 1 for t in texts])
        at = np.concatenate(([0], np.cumsum(sizes)))
        joined = np.frombuffer((BETWEEN.tobytes()).join([*texts, b""]), np.uint8)
        found = repeated_starts(joined, length)
        # The last bytes of a segment start no whole string of it.
        for tail in range(1, length + 1):
            found[at[1:] - tail] = False
        edges = np.flatnonzero(np.diff(found, prepend=False, append=False))
        first, end = edges[::2], edges[1::2]
        owner = np.searchsorted(at, first, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [held["place"].combine_chunks().take(owner), held["content"].combine_chunks().take(owner), held["n"].combine_chunks().take(owner),
             pa.array((first - at[owner]).astype(np.int32)), pa.array((end - at[owner]).astype(np.int32))],
            ["place", "content", "n", "first", "end"])

    schema = pa.schema([("place", pa.int64()), ("content", pa.int64()), ("n", pa.int32()), ("bytes", pa.binary())])
    return segments.repartition(tasks, "place").mapInArrow(sort, "place long, content long, n int, first int, end int")


def _counted_strings(segments: DataFrame, length: int) -> DataFrame:
    """The same runs as from ``_common_strings``, with the strings of one place spread over all tasks.

    Strings count as equal if their SHA-256 digests are.
    """
    def digest(batches):
        for batch in batches:
            owner, start, digests = [], [], []
            for i, (n, text) in enumerate(zip(batch.column("n").to_pylist(), batch.column("bytes"))):
                text = memoryview(text.as_py())
                for at in range(n):
                    owner.append(i)
                    start.append(at)
                    digests.append(hashlib.sha256(text[at : at + length]).digest())
                    if len(owner) == DIGESTS:
                        yield rows(batch, owner, start, digests)
                        owner, start, digests = [], [], []
            yield rows(batch, owner, start, digests)

    def rows(batch, owner, start, digests):
        held = [batch.column(name).take(pa.array(owner, pa.int64())) for name in same]
        return pa.RecordBatch.from_arrays([*held, pa.array(start, pa.int32()), pa.array(digests, pa.binary())], [*same, "at", "digest"])

    same = ["place", "content", "n"]
    strings = segments.mapInArrow(digest, "place long, content long, n int, at int, digest binary")
    repeated = strings.groupBy("digest").agg(F.count("*").alias("times")).where("times > 1").select("digest")
    # Neighbouring starts differ from their positions in the sorted list by the same number.
    return (strings.join(repeated, "digest").groupBy(*same).agg(F.sort_array(F.collect_list("at")).alias("starts"))
            .select(*same, F.posexplode("starts").alias("i", "at"))
            .groupBy(*same, (F.col("at") - F.col("i")).alias("run")).agg(F.min("at").alias("first"), (F.max("at") + 1).alias("end")).drop("run"))


def drop_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Return ``doc_id, n_bytes, spans, kept`` for every row of ``docs (doc_id, text)``.

    ``spans`` are the maximal runs of bytes (``first`` to before ``end``) covered
    by strings of ``length`` bytes that start more than once in all texts, at
    overlapping places and in the same text included, and ``kept`` is what is
    left, as bytes. Strings are judged on the texts as given and never run on
    into another text. Null counts as empty.
    """
    spark = docs.sparkSession
    # Repeated ids are no matter: rows are told apart by id and text, and equal rows have equal results.
    docs = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long"), "text")
    folder = join_path(checkpoint_dir(spark), f"segments-{uuid.uuid4().hex}")
    _find_segments(docs, length).write.parquet(folder)
    segments = spark.read.parquet(folder)

    # Most places occur once; their segments have nothing to meet and go no further.
    places = (segments.groupBy("place").agg(F.count("*").alias("held"), F.min("content").alias("low"), F.max("content").alias("high"),
                                            F.max("inner").alias("inner"))
              .where("held > 1 OR inner").select("place", (F.col("low") != F.col("high")).alias("meets")))
    segments = segments.join(places, "place").checkpoint()
    same = ["place", "content", "n"]
    kinds = segments.groupBy(*same, "meets", "inner").agg(F.count("*").alias("times"), F.min(F.struct("row", "start")).alias("at"))
    # Apart from segments that meet others, those that may repeat strings of their own are sorted.
    wanted = kinds.where("meets OR (inner AND times = 1)").select(*same, "at.row", "at.start").checkpoint()
    volumes = wanted.groupBy("place").agg(F.sum(F.col("n").cast("long") + length).alias("volume"))
    # At most one place for each TASK_BYTES of text.
    crowded, volume = volumes.agg(F.collect_list(F.when(F.col("volume") > TASK_BYTES, F.col("place"))),
                                  F.sum(F.when(F.col("volume") <= TASK_BYTES, F.col("volume")))).first()
    partly = _common_strings(_cut(docs, wanted.where(~F.col("place").isin(crowded)), length), int((volume or 0) // TASK_BYTES) + 1, length)
    if crowded:
        partly = partly.union(_counted_strings(_cut(docs, wanted.where(F.col("place").isin(crowded)), length), length))
    wholly = kinds.where("times > 1").select(*same, F.lit(0).alias("first"), F.col("n").alias("end"))
    found = wholly.union(partly.join(wholly.select(*same), same, "anti"))
    spans = (segments.join(found, same)
             .select("row", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("end") + length - 1).alias("end"))
             .groupBy("row").agg(F.collect_list(F.struct("first", "end")).alias("spans")))
    return _without(docs.join(spans, "row", "left").select("doc_id", "text", "spans"))


def _without(docs: DataFrame) -> DataFrame:
    def remove(batches):
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()), batch.column("spans").to_pylist()):
                text, merged = text.as_py() or b"", []
                for first, end in sorted((s["first"], s["end"]) for s in spans or []):
                    if merged and first <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"first": first, "end": end})
                begins = [0, *(s["end"] for s in merged)]
                kept = b"".join(text[a:b] for a, b in zip(begins, [*(s["first"] for s in merged), len(text)]))
                out.append({"doc_id": doc_id, "n_bytes": len(text), "spans": merged, "kept": kept})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()),
                        ("spans", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))), ("kept", pa.binary())])
    return docs.mapInArrow(remove, "doc_id long, n_bytes long, spans array<struct<first:int,end:int>>, kept binary")


def passage_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes removed from each of ``documents`` as repeated passages, and a digest of the rest."""
    found = drop_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"), "spans")
