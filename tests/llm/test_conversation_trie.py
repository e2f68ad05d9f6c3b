"""Shared openings of conversations against a plain Python version, on chat turns made up for the tests."""

import collections
import hashlib
import random

import pytest

from starloom.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute(table, more=()):
    """Every opening by definition, from the turns of each conversation in order."""
    turns = {c: [] for c in more}
    for conv, turn, role, text, _ in table:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members = collections.defaultdict(list)
    for conv, rows in turns.items():
        path = tuple(row[2:] for row in sorted(rows))
        for depth in range(len(path) + 1):
            members[path[:depth]].append((conv, depth == len(path)))
    children = collections.Counter(path[:-1] for path in members if path)
    leaves, saved = collections.Counter(), collections.Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
    least = {path: min(c for c, _ in convs) for path, convs in members.items()}
    return sorted(repr((least[path], len(path), least[path[:-1]] if path else None, len(convs), children[path], leaves[path], saved[path],
                        hashlib.sha256(",".join(str(c) for c, end in sorted(convs) if end).encode()).hexdigest()))
                  for path, convs in members.items())


def made_up(seed, conversations, choices):
    """Chat turns with few different texts, so that openings are shared at every depth."""
    random_ = random.Random(seed)
    out = []
    for conv in range(conversations):
        out += [(conv * 7 % 1000, turn, random_.choice(["user", None]), "hé" * random_.randrange(choices), "clash")
                for turn in range(random_.randrange(6))]
    return out


@pytest.mark.parametrize("rows", [1, 3, 50, 20_000])
def test_openings_match_a_plain_version(spark, monkeypatch, rows):
    monkeypatch.setattr(trie, "BLOCK_ROWS", rows)
    table = made_up(1, 60, 2) + made_up(2, 150, 60) + [(5000 + c, t, "user", "hot", None) for c in range(120) for t in range(3)]
    # Made-up odd rows: no conversation, no turn number, null and empty texts, and one very long conversation.
    table += [(None, 1, "user", "x", None), (9000, None, None, None, None), (9000, 3, "user", "", None), (9001, None, None, "", None)]
    table += [(9100, t, "user", "go", None) for t in range(700)] + [(9101, t, "user", "go", None) for t in range(650)]
    # Equal turn numbers are ordered by a digest, so the plain version gets each of them once.
    table = list({(row[0], row[1]): row for row in table}.values())
    more = [1, 2, 9000, 9999]
    docs = spark.createDataFrame(table, SCHEMA).repartition(5)
    found = trie.conversation_trie(docs, spark.createDataFrame([(c,) for c in more], "conv_id long"))
    assert sorted(map(repr, map(tuple, found.collect()))) == brute(table, more)


def test_repeated_rows_and_empty_table(spark):
    table = [(1, 0, "user", "hi", None)] * 2 + [(2, 0, "user", "hi", None)]
    found = trie.conversation_trie(spark.createDataFrame(table, SCHEMA)).select("conv_id", "depth", "n_convs", "saved_tokens")
    assert sorted(map(tuple, found.collect())) == [(1, 0, 2, 2), (1, 1, 2, 2), (1, 2, 1, 0)]
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_layouts_of_a_node():
    """Nodes with 3 to 256 children find each of them again."""
    for n in (3, 16, 17, 48, 49, 256):
        keys = [bytes([k * 37 % 256]) + bytes(15) for k in range(n)]
        root = trie.grow(keys)
        assert [root.kids[root.slot(key[0])].ends for key in keys] == [[k] for k in range(n)]
        assert n == 256 or root.slot(n * 37 % 256) == -1
