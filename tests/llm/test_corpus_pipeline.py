"""The corpus pipeline on small tables made up for the test, with missing and repeated ids."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, source string, text string"


def _sentence(rng, words=60):
    return " ".join(f"{rng.choice('bcdfgklm')}{rng.choice('aeiou')}{rng.randrange(900)}" for _ in range(words))


def test_each_row_is_judged_by_itself(spark, tmp_path):
    rng = random.Random(2)
    # Made-up abuse: "vile" and "scum" stand for toxic words.
    toxic = lambda: _sentence(rng, 20) + " vile scum vile scum " + _sentence(rng, 5)
    clean, near, passage = _sentence(rng), _sentence(rng), _sentence(rng, 30)
    docs = [(i, "a", toxic() if i % 3 == 0 else _sentence(rng)) for i in range(300)]
    odd = [(1000, "a", clean), (1000, "a", clean), (1001, "b", clean.replace(" ", "  ")),
           (1002, "a", near), (1003, "a", near + " more"),
           (1004, "a", _sentence(rng)), (1004, "a", toxic()),
           (None, None, toxic()), (None, None, "one of a kind"), (1005, "a", passage + " end"), (1006, "a", None)]
    spark.createDataFrame(docs + odd, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = [r.text for r in got]
    assert len([r for r in got if r.doc_id is not None and r.doc_id < 300]) == 200
    assert len([t for t in texts if t and " ".join(t.split()) == clean]) == 1
    assert len([t for t in texts if t in (near, near + " more")]) == 1
    assert odd[5][2] in texts and "one of a kind" in texts
    assert not any("scum" in t or passage in t for t in texts)
    assert len(got) == 200 + 5


def test_an_empty_corpus_gives_no_rows(spark, tmp_path):
    for name, schema in (("documents", SCHEMA), ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id string, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_whole_texts_reach_python_in_small_batches(spark, tmp_path):
    docs = spark.range(2500).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text")).coalesce(1)
    corpus_pipeline.encode(spark, docs, str(tmp_path))
    sizes = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long")
    assert max(r.n for r in sizes.collect()) <= 1000
