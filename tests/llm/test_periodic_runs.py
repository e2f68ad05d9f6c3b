"""Periodic runs of words against a brute-force search, on texts made up for the tests."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from starloom.llm import periodic_runs


def brute(words):
    """All runs by definition: the smallest period of every maximal repeating stretch."""
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                runs.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def planted(random_, size):
    """A made-up text of stretches that repeat phrases, which may hold repeats themselves."""
    words = []
    while len(words) < size:
        letters = "ab" if random_.random() < 0.6 else "abcdefghijklmnop"
        phrase = random_.choices(letters, k=random_.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 50]))
        if random_.random() < 0.4:
            phrase = ["a"] * random_.randint(1, 40) + phrase
        reach = int(len(phrase) * random_.choice([1, 3.9, 4, 4.5, 7]))
        words += (phrase * 8)[:reach]
    return words


def test_runs_match_a_brute_force_search():
    random_ = random.Random(11)
    texts = [planted(random_, random_.choice([0, 5, 40, 300, 900])) for _ in range(150)]
    texts += [random_.choices("ab", k=k) for k in range(60)] + [["a"] * k for k in (1, 5, 6, 500)]
    numbers = [np.array([ord(w) for w in words], dtype=np.int64) for words in texts]
    found = periodic_runs.find_runs(numbers)
    assert [list(map(tuple, runs.tolist())) for runs in found] == [brute(words) for words in texts]
    for words, runs in zip(numbers[:20], found):
        assert (periodic_runs.find_runs([words])[0] == runs).all()
    assert periodic_runs.find_runs([]) == []


def test_one_long_period():
    phrase = np.random.default_rng(2).integers(0, 50, 5000)
    text = np.concatenate(([7], np.tile(phrase, 5), [phrase[0] + 1]))
    found = [run for run in periodic_runs.find_runs([text])[0].tolist() if run[2] > 100]
    assert len(found) == 1 and found[0][2] == 5000 and found[0][1] >= 25_000


# Made-up texts: null, empty, blank, repeated rows, odd white space and one long loop.
TEXTS = [None, "", " \n", "one two", "go go go go go go", "go go go go go go", "x " + "a b\tc\n" * 5 + "end", "na na " * 3000,
         "a a a a a a b b b b b b", "é \x00 " * 9, "the end " * 4]


@pytest.fixture(scope="module")
def docs(spark):
    table = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "so " * 6, None), (0, "so " * 6, None)]
    return spark.createDataFrame(table, "doc_id long, text string, runs string").repartition(3)


def test_digests_of_documents(spark, docs):
    expected = []
    for i, text, _ in docs.collect():
        words = (text or "").encode().split()
        runs = brute(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        digest = lambda data: hashlib.sha256(data).hexdigest()
        expected.append((i, len(runs), *best, best[1] and 1000 * best[1] // best[2],
                         digest("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()),
                         digest(b" ".join(w for k, w in enumerate(words) if k not in dropped))))
    found = periodic_runs.run_digests(docs)
    assert found.columns == ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_collapsed_text_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "I said no no no no no no thanks")], "doc_id long, text string")
    row = periodic_runs.periodic_runs(docs).first()
    assert (row.collapsed, [tuple(r) for r in row.runs]) == ("I said no thanks", [(2, 6, 1)])
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
