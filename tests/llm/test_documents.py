"""Text operators against plain Python versions, on small rows made up for the tests."""

import collections
import datetime
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starloom.llm import (components, decontaminate, exact_dups, fuse_filter, induced_sort, line_dups, near_dups, pieces,
                          repeated_passages, token_coder, token_files, toxicity, url_lists)

BASE = " ".join(f"word{i}" for i in range(90))
LONG = "The quick brown fox jumps over the lazy dog while nobody at all is watching it. " * 3
# Made-up texts: null, empty, blank, repeated, nearly repeated, periodic, very long and non-ASCII ones.
TEXTS = [None, "", " \n\t", "One", "one", BASE, BASE + " more", BASE.replace("word7 ", "other "), BASE, "a  b\na\tb", "a b a b",
         LONG, "x " + LONG + " y", "ä ß 😀 中文　\x00 end", "same line of text\nown first\nSAME line of text \n", "same line of text",
         "na " * 400, "abc" * 3000, "<|endoftext|> <s> don't", "word" * 50 + "\n\n  tail  "]
SCHEMA = "doc_id long, text string, extra string, kept string, row long"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3 + 1, t, None, "clash", i) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df, *names):
    return {r["doc_id"]: tuple(r[n] for n in names) for r in df.collect()}


def by_id():
    return {i * 3 + 1: t or "" for i, t in enumerate(TEXTS)}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(50, i) for i in range(40, 50)] + [(7, 7), (None, 3), (3, 2)]
    found = {r.id: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 21)} | {i: 40 for i in range(40, 51)}


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates(docs, empty, size, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = {i: shingles(t) for i, t in by_id().items()}
    part = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    found = rows(near_dups.near_duplicates(docs, size, percent), "n_shingles", "component_id", "kept")
    assert found == {i: (len(s), part[i], part[i] == i) for i, s in sets.items()}
    assert near_dups.near_duplicates(empty).count() == 0


def test_near_duplicates_of_few_shingles(spark):
    table = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e f"), (3, "v w x y z")], "doc_id long, text string")
    for percent, component in ((75, 1), (76, 2)):
        found = rows(near_dups.near_duplicates(table, 3, percent), "n_shingles", "component_id")
        assert found == {1: (3, 1), 2: (4, component), 3: (3, 3)}


def test_links_across_the_components_of_a_large_group(spark):
    """Made-up edits of one text: some near it, some only near each other, some near nothing."""
    random_ = random.Random(8)
    words = [f"w{i}" for i in range(120)]
    far = words[:20] + [f"far{i}" for i in range(9)] + words[29:]
    texts = []
    for k in range(160):
        text = list(random_.choice([words, words, far]))
        for at in random_.sample(range(120), random_.choice([0, 1, 3, 6, 9])):
            text[at] = f"new{random_.randrange(400)}"
        texts.append(" ".join(text[random_.choice([0, 0, 4]):]))
    # Two made-up words that a plain polynomial hash takes for one another.
    swapped = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    texts += [swapped, swapped.translate(str.maketrans("ab", "ba"))]
    sets = []
    for text in texts:
        own = text.split()
        sets.append({tuple(own[i:i + 3]) for i in range(max(1, len(own) - 2))})
    part = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = [low if p == high else p for p in part]
    assert 3 < len(set(part)) < 150
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert rows(near_dups.near_duplicates(table, 3, 85), "component_id") == {i: (p,) for i, p in enumerate(part)}


def test_exact_duplicates_across_and_within_batches(docs, empty):
    groups = collections.defaultdict(list)
    for i, t in by_id().items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t)].append(i)
    expected = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    for pair in (exact_dups.halves(docs), (docs, empty), (empty, docs)):
        assert rows(exact_dups.exact_duplicates(*pair), "keep_id", "group_size", "kept") == expected


def test_fuse_filter_holds_its_keys_and_few_others():
    random_ = np.random.default_rng(3)
    for n in (0, 1, 2, 50, 30_000):
        keys = random_.integers(0, 2**63, n, dtype=np.uint64)
        built = fuse_filter.build(keys)
        assert built.may_hold(keys).all()
        assert built.may_hold(random_.integers(0, 2**63, 20_000, dtype=np.uint64)).mean() < 0.01


@pytest.mark.parametrize("broadcast", [8 << 20, 100])
def test_benchmark_hits(spark, docs, empty, monkeypatch, broadcast):
    monkeypatch.setattr(decontaminate, "BROADCAST_BYTES", broadcast)
    items = {"1": "WORD3 " + " ".join(f"word{i}" for i in range(4, 30)), "2": "one", "3": None, "4": "...", "10": "lazy dog, while"}
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))
    expected = {}
    for i, text in by_id().items():
        own, hit, held = words(text), set(), set()
        for name, item in items.items():
            item = words(item)
            n = min(13, len(item))
            for k in range(len(item) - n + 1 if n else 0):
                for at in range(len(own) - n + 1):
                    if own[at:at + n] == item[k:k + n]:
                        hit |= set(range(at, at + n))
                        held.add(name)
        expected[i] = (len(own), len(hit), sorted(held), len(hit) > 0 and 20 * len(hit) >= len(own))
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = decontaminate.judged(decontaminate.benchmark_hits(docs, table))
    assert rows(found, "n_words", "n_hit", "items", "contaminated") == expected
    assert decontaminate.benchmark_hits(empty, table).count() == 0


@pytest.mark.parametrize("broadcast", [8 << 20, 10])
def test_benchmark_items_without_an_id_are_hit(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontaminate, "BROADCAST_BYTES", broadcast)
    table = spark.createDataFrame([(None, "lazy dog"), ("7", "quick brown"), (None, None)], "item_id string, text string")
    texts = spark.createDataFrame([(1, "a lazy dog"), (2, "the quick brown lazy dog")], "doc_id long, text string")
    found = decontaminate.judged(decontaminate.benchmark_hits(texts, table))
    assert rows(found, "n_hit", "items", "contaminated") == {1: (2, [], True), 2: (4, ["7"], True)}


def test_repeated_lines(docs, empty):
    key = lambda line: lower(line.strip(" \t\n\x0b\f\r"))
    holder = {}
    for i, text in sorted(by_id().items()):
        for line in text.split("\n"):
            holder.setdefault(key(line), i)
    kept = {i: [x for x in t.split("\n") if len(key(x)) < 10 or holder[key(x)] == i] for i, t in by_id().items()}
    expected = {i: (len(t.split("\n")), len(t.split("\n")) - len(kept[i]), "\n".join(kept[i])) for i, t in by_id().items()}
    assert rows(line_dups.drop_repeated_lines(docs), "n_lines", "n_dropped", "text") == expected
    assert line_dups.drop_repeated_lines(empty).count() == 0


def test_repeated_passages(docs, empty):
    texts = {i: t.encode() for i, t in by_id().items()}
    counts = collections.Counter(t[k:k + 200] for t in texts.values() for k in range(len(t) - 199))
    expected = {}
    for i, t in texts.items():
        gone = set()
        for k in range(len(t) - 199):
            if counts[t[k:k + 200]] > 1:
                gone |= set(range(k, k + 200))
        expected[i] = (len(t), bytes(b for k, b in enumerate(t) if k not in gone))
    found = rows(repeated_passages.drop_repeated_passages(docs), "n_bytes", "kept")
    assert {i: (n, bytes(k)) for i, (n, k) in found.items()} == expected
    assert repeated_passages.drop_repeated_passages(empty).count() == 0


def test_repeated_passages_in_crowded_places(spark, docs, monkeypatch):
    # Made-up texts: one phrase in all, too short to repeat by itself, and a longer one in some.
    random_, phrase = random.Random(6), LONG[:150]
    noise = lambda: "".join(random_.choice("abcdefgh ") for _ in range(300))
    common = spark.createDataFrame([(1000 + i, noise() + phrase + (LONG[150:230] if i % 3 == 0 else "") + noise()) for i in range(60)], "doc_id long, text string")
    table = docs.select("doc_id", "text").union(common)
    expected = rows(repeated_passages.drop_repeated_passages(table), "n_bytes", "spans", "kept")
    assert sum(len(expected[1000 + i][1]) for i in range(60)) == 20
    sort, largest = repeated_passages._common_strings, []

    def sort_few(segments, tasks, length):
        largest.extend(r[0] for r in segments.groupBy("place").agg({"n": "sum"}).agg({"sum(n)": "max"}).collect())
        return sort(segments, tasks, length)

    monkeypatch.setattr(repeated_passages, "TASK_BYTES", 1000)
    monkeypatch.setattr(repeated_passages, "_common_strings", sort_few)
    assert rows(repeated_passages.drop_repeated_passages(table), "n_bytes", "spans", "kept") == expected
    assert (largest[0] or 0) <= 1000


def test_induced_sort_finds_repeats_with_queues_on_disk():
    random_ = np.random.default_rng(0)
    for _ in range(300):
        text = random_.integers(97, 97 + random_.integers(1, 5), random_.integers(0, 150)).astype(np.uint8)
        depth, data = int(random_.integers(2, 12)), text.tobytes()
        counts = collections.Counter(data[i:i + depth] for i in range(len(data) - depth + 1))
        expected = [i + depth <= len(data) and counts[data[i:i + depth]] > 1 for i in range(len(data))]
        assert induced_sort.repeated_starts(text, depth, limit=20).tolist() == expected


def test_sentencepiece_ids_and_text(docs, empty):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    found = rows(pieces.decode_pieces(pieces.encode_pieces(docs, file), file), "ids", "text")
    assert found == {i: (library.encode(t), library.decode(library.encode(t))) for i, t in by_id().items()}
    assert pieces.encode_pieces(empty, file).count() == 0
    encoder, random_ = pieces.Encoder(pieces.Pieces(file)), random.Random(5)
    for _ in range(3000):
        text = "".join(random_.choice("  \n\taeinthß=-_*1中😀▁") for _ in range(random_.randint(0, 40)))
        assert np.frombuffer(encoder.encode(text), "<i4").tolist() == library.encode(text), text


def test_ids_are_decoded_in_slices_of_bounded_size():
    lists = pa.array([[1] * 5, [1] * 5, None, [1] * 30, [2], []], pa.list_(pa.int32()))
    found = [(first, end, ends.tolist()) for first, end, ends in pieces.id_slices(lists, 10)]
    assert found == [(0, 3, [5, 10, 10]), (3, 4, [30]), (4, 6, [1, 1])]


def test_token_files(spark, docs, scratch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, file, scratch + "/tokens")
    library, start, expected = Tokenizer.from_file(file), 0, {}
    for i, t in sorted(by_id().items()):
        ids = np.array([*library.encode(t, add_special_tokens=False).ids, 0], "<u4").tobytes()
        expected[i] = (start, ids)
        start += len(ids) // 4
    assert rows(token_files.read_token_files(spark, scratch + "/tokens"), "start", "ids") == expected


def test_token_files_hold_a_long_repetitive_text(spark, scratch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made-up text of three million ids; the words near its end occur nowhere before.
    text = " the" * 3_000_000 + "".join(f" {w} the the the the" for w in LONG.split() + BASE.split())
    table = spark.createDataFrame([(1, "before"), (2, text), (3, "after")], "doc_id long, text string")
    token_files.write_token_files(table, file, scratch + "/tokens")
    library = Tokenizer.from_file(file)
    expected = {i: np.array([*library.encode(t, add_special_tokens=False).ids, 0], "<u4").tobytes() for i, t in table.collect()}
    found = rows(token_files.read_token_files(spark, scratch + "/tokens"), "ids")
    assert all(found[i][0] == ids for i, ids in expected.items())


def test_token_coder_round_trip_and_damage():
    random_ = np.random.default_rng(1)
    for n in (0, 1, 513, 70_000):
        for top in (2, 50_257):
            ids = random_.integers(0, top, n)
            block = token_coder.encode_block(ids, 50_257)
            assert (token_coder.decode_block(block) == ids).all()
    with pytest.raises(ValueError):
        token_coder.decode_block(block[:-1] + bytes([block[-1] ^ 1]))


def test_url_lists_apply_as_of_the_fetch(spark):
    day = lambda n: datetime.datetime(2024, 1, n)
    entries = spark.createDataFrame(
        [("spam", "Bad.example", None, True, day(5)), ("spam", "bad.example", None, True, day(6)), ("spam", "bad.example", None, False, day(9)),
         ("adult", "ok.example", "/x/", True, day(1)), ("adult", None, None, True, day(1))],
        "list_name string, host string, path string, listed boolean, at timestamp")
    captures = [(1, "http://bad.example/a", day(4)), (2, "https://u@www.BAD.example:80/a?b", day(5)), (3, "http://bad.example", day(9)),
                (4, "http://ok.example/x/1", day(2)), (5, "http://ok.example/y", day(2)), (6, None, day(7)), (7, "http://bad.example", None),
                (8, "http://notbad.example", day(7)), (9, "nonsense", day(7))]
    found = url_lists.apply_url_lists(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), entries)
    assert {r.page_id: r.lists for r in found.where("NOT allowed").collect()} == {2: ["spam"], 4: ["adult"]}
    assert found.count() == len(captures)


def test_toxicity_on_held_out_rows(spark):
    random_ = random.Random(2)
    # Made-up abuse: any word beginning with "vile" marks a text as toxic.
    data = []
    for i in range(1500):
        words = [random_.choice("the and of in to a for with on by".split()) + random_.choice("abcdefgh") for _ in range(40)]
        toxic = i % 5 == 0
        if toxic:
            words[random_.randrange(40)] = "vile" + random_.choice("abcdefgh")
        data.append((i, " ".join(words), int(toxic), 1))
    table = spark.createDataFrame([*data, (5000, None, None, None), (5001, "", None, None)], "doc_id long, text string, toxic int, quality int")
    judged = rows(toxicity.judge_toxicity(table.select("doc_id", "text"), table.where("doc_id < 1000").select("doc_id", "toxic", "quality")), "kept")
    assert sum(judged[i][0] == (i % 5 == 0) for i in range(1000, 1500)) <= 10
    assert judged[5000][0] is not None and len(judged) == 1502
