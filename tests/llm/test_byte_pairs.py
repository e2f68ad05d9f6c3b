"""Byte-level BPE against the tiktoken library, on texts made up for the tests."""

import hashlib
import os
import random

import pytest
import tiktoken

from starloom.llm import byte_pairs

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
# Made-up texts: null, empty, blank, repeated, periodic, one endless word, odd spaces and rare characters.
TEXTS = [None, "", " ", " \n\t ", "They'll say it's fine,  don't they?", "They'll say it's fine,  don't they?", "<|endoftext|> x",
         "Größe 123456 　中文字符 \x85 \x1c a", "😀😀 é \x00", "ab" * 5000, "word " * 3000, "äöü" * 700, "   indented\n\n\n    more   "]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.read_ranks(RANKS), special_tokens={})


def test_ids_and_bytes_match_the_library(spark, library):
    table = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", None), (0, "same id", None)]
    docs = spark.createDataFrame(table, "doc_id long, text string, ids string").repartition(3)
    found = byte_pairs.decode_bytes(byte_pairs.encode_bytes(docs, RANKS), RANKS).collect()
    expected = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in table]
    assert sorted((str(r.doc_id), r.ids, bytes(r.data)) for r in found) == sorted((str(i), ids, data) for i, ids, data in expected)


def test_random_parts_and_long_texts(library, monkeypatch):
    random_, ranks = random.Random(5), byte_pairs.read_ranks(RANKS)
    for _ in range(2000):
        part = "".join(random_.choices("abenrst ßé中", k=random_.randint(1, 40)))
        assert byte_pairs.merge_pairs(part.encode(), ranks) == library._core_bpe.encode_single_piece(part.encode())
    monkeypatch.setattr(byte_pairs, "STRETCH", 7)
    encoder = byte_pairs.Encoder(ranks)
    for _ in range(500):
        text = "".join(random_.choices("ab1'st, \n\t", k=60))
        assert memoryview(encoder.encode(text)).cast("i").tolist() == library.encode_ordinary(text)


def test_empty_table_and_unknown_ids(spark):
    assert byte_pairs.encode_bytes(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0
    odd = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>")
    assert [bytes(r.data) for r in byte_pairs.decode_bytes(odd, RANKS).collect()] == [b"", b""]


def test_digests_of_a_stored_table(spark, library, scratch):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for row in byte_pairs.byte_digests(spark, scratch).collect():
        text = TEXTS[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert tuple(row)[1:] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                  hashlib.sha256(text.encode()).hexdigest())
