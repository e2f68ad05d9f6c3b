"""Runs of periodic words: stretches that repeat a phrase at least four times over.

Periods below ``LOWEST`` are found by comparing the words with themselves, a few
words on. Longer ones are found by scale: at scale t (8, 16, 32, ...), a position
belongs to the synchronising set if the smallest hash of t words, among those
starting up to t words on, lies at one of the two ends. Equal surroundings of 2t
words so give equal decisions, and the set has few members. Two successive members
with equal surroundings, t to 2t words apart, propose that distance as a period,
which is then checked word by word. Positions in highly periodic stretches stay out
of the set, or it would grow dense there; the smaller scales have found their periods.

A run with a period from t to 2t and four repeats has a member in its first t
words, and the next equal surroundings are exactly one period on. So no run is missed
(but for two equal 64-bit hashes of different words within one such run).
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import text as tx

# Every run is at least so many words long, and so many periods.
LEAST_WORDS, REPEATS = 6, 4
# The first scale of the synchronising sets, a power of two.
LOWEST = 8
_OUT = np.uint64(2**64 - 1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _close_runs(text: np.ndarray, period: int) -> np.ndarray:
    """Rows of start, end and period of all stretches that repeat after ``period`` words."""
    same = np.concatenate(([False], text[:-period] == text[period:], [False]))
    edges = np.flatnonzero(same[1:] != same[:-1])
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= (REPEATS - 1) * period
    return np.stack([starts[long], ends[long] + period, np.full(long.sum(), period)], axis=1)


def _matching(text: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The stretch of positions around ``at`` whose words come again ``period`` words on."""
    end, size = at, 64
    while True:
        ahead = text[end + period : end + period + size]
        differ = np.flatnonzero(text[end : end + len(ahead)] != ahead)
        if len(differ) or not len(ahead):
            end += int(differ[0]) if len(differ) else 0
            break
        end, size = end + len(ahead), 2 * size
    start, size = at, 64
    while start:
        low = max(0, start - size)
        differ = np.flatnonzero(text[low:start] != text[low + period : start + period])
        if len(differ):
            start = low + int(differ[-1]) + 1
            break
        start, size = low, 2 * size
    return start, end


def _proposals(hashes: np.ndarray, wider: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Rows of a distance and a position whose surroundings of ``2 * scale`` words come again there."""
    excluded = np.zeros(len(hashes) + 1, dtype=np.int64)
    inner = periodic[(periodic[:, 2] * REPEATS <= scale) & (periodic[:, 1] - periodic[:, 0] >= scale)]
    inner = inner[inner[:, 0] < len(hashes)]
    np.add.at(excluded, inner[:, 0], 1)
    np.add.at(excluded, np.minimum(inner[:, 1] - scale + 1, len(hashes)), -1)
    values = np.where(np.cumsum(excluded[:-1]) > 0, _OUT, hashes)
    lowest, step = values, 1
    while step < scale:
        lowest = np.minimum(lowest[:-step], lowest[step:])
        step *= 2
    left, right = values[:-scale], values[scale:]
    lowest = np.minimum(lowest[: len(right)], right)
    members = np.flatnonzero((lowest != _OUT) & ((left == lowest) | (right == lowest)))
    order = np.argsort(wider[members], kind="stable")
    members, around = members[order], wider[members[order]]
    apart = np.diff(members)
    pairs = np.flatnonzero((around[1:] == around[:-1]) & (apart >= scale) & (apart < 2 * scale))
    found = np.stack([apart[pairs], members[pairs]], axis=1)
    return found[np.lexsort((found[:, 1], found[:, 0]))]


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Runs of every text of word numbers, as rows of start, length and period in that order.

    A run is a stretch with that smallest period which no neighbouring word carries on.
    """
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    # Longest first, so that the texts a scale applies to come first; no run goes past the numbers between them.
    sizes = np.array([len(texts[k]) + 1 for k in order], dtype=np.int64)
    begins = np.concatenate(([0], np.cumsum(sizes)))
    text = np.concatenate([part for at, k in enumerate(order) for part in (texts[k], [-1 - at])] or [np.empty(0)]).astype(np.int64)
    found = [_close_runs(text, period) for period in range(1, min(LOWEST, len(text)))]
    runs = np.concatenate(found) if found else np.empty((0, 3), dtype=np.int64)
    hashes, width = tx.mix(text.astype(np.uint64) * _FACTOR + np.uint64(1)), 1
    while len(texts) and width * REPEATS < sizes[0]:
        end = begins[np.count_nonzero(sizes > width * REPEATS)]
        hashes = hashes[: end - width + 1]
        wider = tx.mix(hashes[:-width] * _FACTOR + hashes[width:])
        if width >= LOWEST:
            more, last, reached = [], 0, 0
            for period, at in _proposals(hashes, wider, width, runs).tolist():
                if period == last and at < reached:
                    continue
                start, reached = _matching(text, at, period)
                last = period
                if reached - start >= (REPEATS - 1) * period:
                    more.append((start, reached + period, period))
            if more:
                runs = np.concatenate([runs, np.array(more, dtype=np.int64)])
        hashes, width = wider, 2 * width
    # A stretch also repeats after every multiple of its period: the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first & (runs[:, 1] - runs[:, 0] >= LEAST_WORDS)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    cuts = np.searchsorted(runs[:, 0], begins)
    out = [np.empty((0, 3), dtype=np.int64)] * len(texts)
    for at, k in enumerate(order):
        own = runs[cuts[at] : cuts[at + 1]]
        out[k] = np.stack([own[:, 0] - begins[at], own[:, 1] - own[:, 0], own[:, 2]], axis=1)
    return out


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, each run cut down to its first period."""
    if len(runs):
        inside = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(inside, runs[:, 0] + runs[:, 2], 1)
        np.add.at(inside, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(inside[:-1]) == 0).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, runs, collapsed`` for every row of ``docs (doc_id, text)``.

    Words end at spaces, tabs and line breaks only. ``runs`` lists word number, length
    and period by start; ``collapsed`` is the text with every run cut down to its first
    period. Null and empty texts have no runs and an empty ``collapsed``. Repeated rows,
    and rows without an id, are each judged by themselves. Other columns are left out.
    """

    def find(batches):
        for batch in batches:
            for first, end, data, offsets in tx.text_slices(batch.column("text")):
                words = [data[a:b].tobytes().split() for a, b in zip(offsets[:-1], offsets[1:])]
                numbers, fresh = {}, count()
                runs = find_runs([np.fromiter(map(numbers.setdefault, w, fresh), np.int64, len(w)) for w in words])
                table = np.concatenate(runs)
                ends = np.concatenate(([0], np.cumsum([len(r) for r in runs])))
                rows = pa.StructArray.from_arrays([pa.array(table[:, k]) for k in range(3)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:end], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows),
                     pa.array([_collapsed(w, r) for w, r in zip(words, runs)], pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one with most repeats, and digests of all runs and the collapsed text.

    Of equally many repeats, the run that starts first counts, then the one with the smaller period.
    """
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda top, run: F.when(more(run, top), run).otherwise(top))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return periodic_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
