"""Toxicity by a chain of linear classifiers over word features.

Categories are predicted one after the other, and each model also reads the
probabilities of the categories before it. While training, those come from
models that haven't seen the document (out-of-fold predictions), so that a
later model learns how far the earlier ones can be trusted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import text as tx

FEATURES = 1 << 20
# Labelled documents that training reads at most; which ones depends on a hash of their ids.
TRAINING_ROWS = 12_000
# Word features that one model may use.
CHOSEN = 3_000
# Standard errors by which a feature's share must differ between the classes; chance alone stays below that.
CHANCE = 5.0
FOLDS = 3


class Linear:
    """Logistic regression on the presence of chosen features and on a few plain numbers."""

    def fit(self, rows: list[np.ndarray], extra: np.ndarray, y: np.ndarray) -> Linear:
        yes, no = max(1, y.sum()), max(1, (1 - y).sum())
        there, with_yes = _document_counts(rows), _document_counts([r for r, mark in zip(rows, y) if mark])
        a, b = with_yes / yes, (there - with_yes) / no
        share = np.clip(there / len(rows), 0.5 / len(rows), 1 - 0.5 / len(rows))
        gap = np.abs(a - b) / np.sqrt(share * (1 - share) * (1 / yes + 1 / no))
        chosen = np.argsort(-gap, kind="stable")[:CHOSEN]
        chosen = chosen[gap[chosen] > CHANCE]
        self.chosen = len(chosen)
        self.place = np.full(FEATURES, -1, np.int32)
        self.place[chosen] = np.arange(len(chosen))
        x = np.zeros((len(rows), len(chosen) + extra.shape[1] + 1), np.float32)
        for i, at in enumerate(self.place[r] for r in rows):
            x[i, at[at >= 0]] = 1
        x[:, len(chosen) : -1], x[:, -1] = extra, 1
        self.weights = self._descend(x, y)
        return self

    @staticmethod
    def _descend(x: np.ndarray, y: np.ndarray, steps: int = 150, ridge: float = 1e-4) -> np.ndarray:
        """Adam on the whole sample, both classes weighing the same."""
        w, m, v = (np.zeros(x.shape[1], np.float32) for _ in range(3))
        share = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum())).astype(np.float32)
        for step in range(1, steps + 1):
            slope = x.T @ (share * (_sigmoid(x @ w) - y).astype(np.float32)) + ridge * w
            m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
            w -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return w

    def predict(self, rows: list[np.ndarray], extra: np.ndarray) -> np.ndarray:
        sums = [self.weights[at[at >= 0]].sum() for at in (self.place[r] for r in rows)]
        return _sigmoid(np.array(sums) + extra @ self.weights[self.chosen : -1] + self.weights[-1])


class Chain:
    """One model for each category, in order."""

    def fit(self, rows: list[np.ndarray], labels: np.ndarray) -> Chain:
        self.models, fold = [], np.arange(len(rows)) % FOLDS
        seen = np.zeros((len(rows), 0), np.float32)
        for y in labels.T.astype(np.float32):
            self.models.append(Linear().fit(rows, seen, y))
            unseen = np.zeros(len(rows), np.float32)
            for k in range(FOLDS if len(self.models) < labels.shape[1] else 0):
                inner, outer = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
                if len(inner) and len(outer):
                    model = Linear().fit([rows[i] for i in inner], seen[inner], y[inner])
                    unseen[outer] = model.predict([rows[i] for i in outer], seen[outer])
            seen = np.column_stack([seen, unseen])
        return self

    def predict(self, rows: list[np.ndarray]) -> np.ndarray:
        seen = np.zeros((len(rows), 0), np.float32)
        for model in self.models:
            seen = np.column_stack([seen, model.predict(rows, seen)])
        return seen


def _document_counts(rows: list[np.ndarray]) -> np.ndarray:
    """Number of documents with each feature, counted a few documents at a time."""
    total = np.zeros(FEATURES, np.int64)
    for i in range(0, len(rows), 500):
        total += np.bincount(np.concatenate(rows[i : i + 500]), minlength=FEATURES)
    return total


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def word_features(column: pa.Array) -> list[np.ndarray]:
    """Distinct hashed features of each text: its words, their beginnings and their last bytes."""
    rows = []
    table = tx.spaced_words()
    for first, end, data, offsets in tx.text_slices(column):
        data = tx.lower_ascii(data)
        starts, ends, firsts = tx.word_bounds(data, offsets, table)
        parts = [(starts, ends), (np.maximum(starts, ends - 3), ends)]
        parts += [(starts, np.minimum(ends, starts + n)) for n in (4, 5, 6)]
        hashes = np.stack([tx.run_hashes(data, a, b) + np.uint64(i) for i, (a, b) in enumerate(parts)], axis=1)
        found = (tx.mix(hashes) & np.uint64(FEATURES - 1)).astype(np.int32)
        rows += [np.unique(found[firsts[i] : firsts[i + 1]]) for i in range(end - first)]
    return rows


def train_chain(docs: DataFrame, labels: DataFrame, categories: list[str], max_rows: int = TRAINING_ROWS) -> Chain:
    """Fit a chain for 0/1 columns of ``labels``, which joins ``docs`` on ``doc_id``.

    At most about ``max_rows`` labelled documents are used; rows without a text
    or with a null label are not. Without any labelled row nothing counts as toxic.
    """
    wanted = labels.select("doc_id", *categories).dropna().dropDuplicates(["doc_id"])
    share = min(1.0, max_rows / max(1, wanted.count()))
    wanted = wanted.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def features(batches):
        for batch in batches:
            lists = pa.array([r.tolist() for r in word_features(batch.column("text"))], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([lists, *(batch.column(f"y{i}") for i in range(len(categories)))],
                                             ["found", *(f"y{i}" for i in range(len(categories)))])

    marks = [F.col(c).cast("int").alias(f"y{i}") for i, c in enumerate(categories)]
    sample = (docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(wanted), "doc_id").select("text", *marks)
              .mapInArrow(features, "found array<int>, " + ", ".join(f"y{i} int" for i in range(len(categories)))).toArrow())
    if not len(sample):
        return Chain().fit([np.zeros(0, np.int32)], np.zeros((1, len(categories))))
    rows = [np.asarray(r.values) for r in sample["found"]]
    return Chain().fit(rows, np.column_stack([sample[f"y{i}"].to_numpy() for i in range(len(categories))]))


def score_toxicity(docs: DataFrame, chain: Chain, categories: list[str]) -> DataFrame:
    """Return ``doc_id`` and a probability per category for every row of ``docs (doc_id, text)``.

    Whole texts are read. A null or empty text has no words and scores as the models' base rate.
    """
    model = docs.sparkSession.sparkContext.broadcast(chain)

    def score(batches):
        for batch in batches:
            for first, end, _, _ in tx.text_slices(batch.column("text")):
                found = model.value.predict(word_features(batch.column("text")[first:end])).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:end], *(pa.array(p) for p in found.T)], ["doc_id", *categories])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, " + ", ".join(f"{c} double" for c in categories))


def judge_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id, low_quality, toxic, kept``: two probabilities, and whether toxic is unlikely.

    Low quality comes first in the chain, as junk and abuse often share their words.
    """
    categories = ["low_quality", "toxic"]
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    scores = score_toxicity(docs, train_chain(docs, labels, categories), categories)
    return scores.withColumn("kept", F.col("toxic") < 0.5)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from those that ``labels`` covers."""
    return judge_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
