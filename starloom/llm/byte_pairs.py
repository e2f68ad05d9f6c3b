"""Byte-level BPE encoding and decoding as DataFrame operators.

A text is cut by a split pattern and every part is merged by itself. A segment
tree over the part's byte positions holds the rank of the pair that starts at
each of them, so the leftmost pair of the lowest rank is always at its root. A
merge changes three positions, each in logarithmic time, which keeps very long
parts (one word of megabytes) affordable. Parts repeat, so their ids are remembered.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import text as tx

# Contractions, then letters, digits or other signs with the space before them, then white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Parts that a worker remembers before it starts afresh, and the longest of them in characters.
REMEMBERED, LONGEST = 500_000, 40
# Characters of a text that are cut into parts at once.
STRETCH = 1 << 20
# Above every rank: no such pair.
NONE = 1 << 62
# Children of a node of the segment tree.
WIDTH = 16


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Tokens and their ranks from lines of base64 text and a number."""
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_pairs(part: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of ``part``: the pair of the lowest rank is merged first, the leftmost of equals."""
    known = ranks.get(part)
    if known is not None:
        return [known]
    n, lookup = len(part), ranks.get
    values = [NONE] * n
    for i in range(n - 1):
        rank = lookup(part[i : i + 2])
        if rank is not None:
            values[i] = rank << 32 | i
    levels = [values]
    while len(levels[-1]) > WIDTH:
        low = levels[-1]
        levels.append([min(low[at : at + WIDTH]) for at in range(0, len(low), WIDTH)])
    steps, top = list(zip(levels, levels[1:])), levels[-1]
    after, before = list(range(1, n + 2)), list(range(-1, n))
    while (best := min(top)) != NONE:
        i = best & 0xFFFFFFFF
        gone, previous = after[i], before[i]
        end = after[i] = after[gone]
        before[end] = i
        values[gone] = values[i] = NONE
        if end < n and (rank := lookup(part[i : after[end]])) is not None:
            values[i] = rank << 32 | i
        if previous >= 0:
            rank = lookup(part[previous:end])
            values[previous] = NONE if rank is None else rank << 32 | previous
        changed = (gone, i, max(previous, 0))
        for low, high in steps:
            changed = {at // WIDTH for at in changed}
            for at in changed:
                high[at] = min(low[at * WIDTH : (at + 1) * WIDTH])
    out, i = [], 0
    while i < n:
        out.append(ranks[part[i : after[i]]])
        i = after[i]
    return out


class _Parts(dict):
    """Ids of parts as little-endian 32-bit integers, worked out when first asked for."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks

    def __missing__(self, part: str) -> bytes:
        ids = merge_pairs(part.encode(), self.ranks)
        ids = struct.pack(f"<{len(ids)}i", *ids)
        if len(part) <= LONGEST:
            self[part] = ids
        return ids


class Encoder:
    """Encodes texts one at a time; a worker keeps it, with what it remembers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT) -> None:
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("every single byte must have a rank")
        self.ranks, self.pattern = ranks, pattern
        self.parts = self.find = None

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pattern": self.pattern, "parts": None, "find": None}

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian 32-bit integers."""
        if self.parts is None:
            self.parts, self.find = _Parts(self.ranks), regex.compile(self.pattern).findall
        if len(self.parts) > REMEMBERED:
            self.parts.clear()
        return b"".join(b"".join(map(self.parts.__getitem__, self.find(part))) for part in self.stretches(text))

    def stretches(self, text: str) -> Iterator[str]:
        """Cut a long text where white space begins, which is a border of parts under ``SPLIT``.

        Other patterns may have parts that run on into white space, so their texts stay whole.
        """
        begin = 0
        while self.pattern == SPLIT and len(text) - begin > STRETCH:
            border = regex.compile(r"(?<=\S)\s").search(text, begin + STRETCH)
            if border is None:
                break
            yield text[begin : border.start()]
            begin = border.start()
        yield text[begin:] if begin else text


def encode_bytes(docs: DataFrame, ranks_file: str, pattern: str = SPLIT) -> DataFrame:
    """Return ``doc_id, ids`` for every row of ``docs (doc_id, text)``; other columns are left out.

    Special tokens in a text are ordinary text. A null text counts as empty and
    has no ids. Rows without a ``doc_id`` and repeated rows stay as they are.
    Only the caller reads ``ranks_file``.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(read_ranks(ranks_file), pattern))

    def encode(batches):
        known = encoder.value
        for batch in batches:
            column = batch.column("text")
            for first, end, _, _ in tx.text_slices(column, 4 << 20):
                rows = [known.encode(t or "") for t in column[first:end].to_pylist()]
                ends = np.concatenate(([0], np.cumsum([len(r) // 4 for r in rows])))
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), "<i4")))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:end], ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_bytes(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Return ``doc_id, ids, data`` for every row of ``encoded (doc_id, ids)``.

    ``data`` holds the bytes that the ids stand for; those of a cut list need not
    be valid UTF-8. Null or no ids give no bytes. Unknown ids fail the job.
    """
    spelled = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in read_ranks(ranks_file).items()})

    def decode(batches):
        token = spelled.value.__getitem__
        for batch in batches:
            data = (b"".join(map(token, ids.values.to_pylist())) if ids.is_valid else b"" for ids in batch.column("ids"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("ids"), pa.array(data, pa.binary())], ["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, data binary")


def byte_digests(spark: SparkSession, sf_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Ids of every document and the bytes decoded from them, as counts and digests.

    The ranks default to ``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks_file)
    return decode_bytes(encoded, ranks_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))
