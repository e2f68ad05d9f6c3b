"""From raw documents to token ids: five stages, each a table that the next one reads.

Run it with ``run(spark, folder)``, where the folder holds ``documents``,
``labels`` and ``benchmark`` as Parquet. A document leaves the corpus when it
is likely toxic, repeats an earlier text, nearly repeats one, or holds benchmark
passages; what stays is encoded. Each row is judged by itself, also where ids are
missing or repeated; of rows repeated as a whole, one stays.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontaminate import benchmark_hits, judged
from starloom.llm.exact_dups import exact_duplicates, halves
from starloom.llm.near_dups import near_duplicates
from starloom.llm.pieces import decode_pieces, encode_pieces
from starloom.llm.toxicity import judge_toxicity
from starloom.session import bound_text_batches, checkpoint_dir, join_path


def _numbered(docs: DataFrame) -> DataFrame:
    """Add ``_row``: the id, or a number above all ids where the id is missing or repeated."""
    ids = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).agg(
        F.max("doc_id"), F.max((F.col("rows") > 1) | F.col("doc_id").isNull())).first()
    if not ids[1]:
        return docs.withColumn("_row", F.col("doc_id").cast("long"))
    doubtful = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_rows")).where("doc_id IS NOT NULL AND _rows > 1")
    # The place of a row in its file is the same whenever the stage reads it again.
    placed = docs.withColumn("_place", F.monotonically_increasing_id() + 1 + (ids[0] or 0))
    return (placed.join(doubtful, "doc_id", "left")
            .withColumn("_row", F.when(F.col("doc_id").isNull() | F.col("_rows").isNotNull(), F.col("_place")).otherwise(F.col("doc_id")))
            .select(*docs.columns, "_row"))


def _kept(docs: DataFrame, rejects: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of ``docs`` without those that ``rejects`` returns; it sees each row under an id of its own.

    The rejected ids are written first, so that Spark knows their size when it plans the
    join: few are sent to all tasks, and the texts needn't be shuffled.
    """
    bound_text_batches(docs.sparkSession)
    rows = _numbered(docs)
    path = join_path(checkpoint_dir(docs.sparkSession), f"rejected-{uuid.uuid4().hex}")
    rejects(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row")).write.parquet(path)
    return rows.join(docs.sparkSession.read.parquet(path), "_row", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain finds toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _kept(docs, lambda rows: judge_toxicity(rows, labels).where("NOT kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts."""
    return _kept(docs, lambda rows: exact_duplicates(*halves(rows)).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 percent of their five-word shingles."""
    return _kept(docs, lambda rows: near_duplicates(rows, shingle_words=5, percent=80).where("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with five percent or more of their words in benchmark passages."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _kept(docs, lambda rows: judged(benchmark_hits(rows, items)).where("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, ids, text``: SentencePiece ids and the text decoded from them."""
    bound_text_batches(spark)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode_pieces(encode_pieces(docs, model), model)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared checkpoint folder."""
    folder = join_path(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = join_path(folder, str(i))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
