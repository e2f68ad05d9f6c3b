"""Token files: documents as compressed runs of byte-level BPE ids, in the order of their ids."""

from __future__ import annotations

import os
import re
import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import text as tx
from starloom.llm.token_coder import LANE_IDS, LANES, decode_block, encode_block
from starloom.session import checkpoint_dir, join_path

BLOCK_IDS = LANES * LANE_IDS
REMEMBERED = 400_000
# Characters with the Unicode property White_Space.
SPACE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


class WordTokenizer:
    """Encodes texts with the tokenizers library, each distinct word once.

    The vocabulary's own rule never joins characters across the place where a
    word with the space before it begins, so words can be looked up one by one.
    Texts that may spell special tokens go to the library whole.
    """

    def __init__(self, definition: str) -> None:
        self.definition, self.library, self.words = definition, None, {}
        self.pattern = f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"

    def __getstate__(self) -> dict:
        return self.__dict__ | {"library": None, "words": {}}

    def _library(self, texts: list[str]) -> list[bytes]:
        if self.library is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self.library = Tokenizer.from_str(self.definition)
        return [np.array(e.ids, "<u4").tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.words) > REMEMBERED:
            self.words.clear()
        words = self.words
        split = [None if "<|" in t else re.findall(self.pattern, t) for t in texts]
        new = list({w for s in split if s for w in s if w not in words})
        words.update(zip(new, self._library(new)))
        return [self._library([t])[0] if s is None else b"".join([words[w] for w in s]) for s, t in zip(split, texts)]


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0) -> None:
    """Write the ids of ``docs (doc_id, text)`` to ``folder``, which must not exist yet.

    Documents go out in ascending ``doc_id`` order, each followed by ``end_id``;
    a null text has that id only. The folder holds Parquet files whose rows are
    whole documents of up to half a million ids together, readable on their own:
    ``part`` and ``begin`` place a row, ``doc_ids`` and ``sizes`` cut it into
    documents, ``ids`` is its content in blocks coded by ``token_coder``, each
    with a checksum. A longer document has a row for itself, of several blocks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    size = Tokenizer.from_str(definition).get_vocab_size()
    tokenizer = docs.sparkSession.sparkContext.broadcast(WordTokenizer(definition))
    end = np.array([end_id], "<u4").tobytes()

    def code(batches):
        part, begin, doc_ids, runs, held = TaskContext.get().partitionId(), 0, [], [], 0

        def row():
            sizes, ids = [len(r) // 4 for r in runs], np.frombuffer(b"".join(runs), "<u4")
            coded = [encode_block(ids[at : at + BLOCK_IDS], size) for at in range(0, held, BLOCK_IDS)]
            return pa.RecordBatch.from_pylist(
                [{"part": part, "begin": begin, "n_ids": held, "doc_ids": doc_ids, "sizes": sizes, "ids": coded}], schema=schema)

        for batch in batches:
            for first, last, _, _ in tx.text_slices(batch.column("text")):
                texts = [t or "" for t in batch.column("text")[first:last].to_pylist()]
                for doc_id, ids in zip(batch.column("doc_id")[first:last].to_pylist(), tokenizer.value.encode(texts)):
                    more = len(ids) // 4 + 1
                    if runs and held + more > BLOCK_IDS:
                        yield row()
                        begin, doc_ids, runs, held = begin + held, [], [], 0
                    doc_ids.append(doc_id)
                    runs.append(ids + end)
                    held += more
        if runs:
            yield row()

    schema = pa.schema([("part", pa.int32()), ("begin", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("ids", pa.list_(pa.binary()))])
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(code, "part int, begin long, n_ids long, doc_ids array<long>, sizes array<long>, ids array<binary>")
     .write.option("compression", "uncompressed").parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id, start, ids`` of every document in a folder of token files.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included,
    and ``start`` counts the ids of all documents before it. Only one total for
    each written part is collected. A damaged block fails the read.
    """
    blocks = spark.read.parquet(folder)
    totals = sorted(tuple(r) for r in blocks.groupBy("part").agg(F.sum("n_ids")).collect())
    before = np.concatenate(([0], np.cumsum([n for _, n in totals], dtype=np.int64)))
    offsets = spark.sparkContext.broadcast({part: int(at) for (part, _), at in zip(totals, before)})

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = b"".join([decode_block(b).astype("<u4").tobytes() for b in row["ids"]])
                ends = np.cumsum(row["sizes"], dtype=np.int64)
                starts = ends - row["sizes"]
                runs = [ids[4 * a : 4 * b] for a, b in zip(starts, ends)]
                starts += offsets.value[row["part"]] + row["begin"]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(runs, pa.binary())],
                                                 ["doc_id", "start", "ids"])

    return blocks.select("part", "begin", "doc_ids", "sizes", "ids").mapInArrow(read, "doc_id long, start long, ids binary")


def token_file_index(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``documents`` as token files, read them back and tell where each document lies.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = join_path(checkpoint_dir(spark), f"token-files-{uuid.uuid4().hex}")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file, folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
