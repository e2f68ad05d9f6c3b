"""Sources and sinks: round trips through files written by the test itself."""

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from starloom.operators.conform import RejectBudgetError, conform_failures, conform_to_schema, split_rejects
from starloom.operators.rows import filter_equals, filter_not_in, filter_not_null, preview_rows, project_rename
from starloom.sinks import write_csv_gzip, write_csv_quoted, write_jsonl_gzip, write_partitioned
from starloom.sources import (
    read_csv_files, read_json_array, read_json_by_name, read_json_paths, read_json_tree, read_lake_table,
)


def _jsonl(path, rows, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "\n".join(json.dumps(r) for r in rows) + "\n"
    if compress:
        with gzip.open(path, "wt") as f:
            f.write(data)
    else:
        with open(path, "w") as f:
            f.write(data)


def test_json_tree_reads_every_depth(spark, scratch):
    _jsonl(os.path.join(scratch, "a", "b", "c", "s1.json"), [{"song_id": "S1", "year": 2000}])
    _jsonl(os.path.join(scratch, "a", "s2.json"), [{"song_id": "S2", "year": 0}])
    _jsonl(os.path.join(scratch, "a", "skip.txt"), [{"song_id": "X"}])
    got = sorted(r.song_id for r in read_json_tree(spark, os.path.join(scratch, "a"), "song_id string, year int").collect())
    assert got == ["S1", "S2"]


def test_stage_by_name_then_conform(spark, scratch):
    # Made-up log lines: quoted numbers, an empty id, a decimal session and a stray key case.
    _jsonl(os.path.join(scratch, "log", "x.json"), [
        {"userId": "7", "sessionId": "3.0", "length": 200.5, "Level": "paid"},
        {"userId": "", "sessionId": 4, "length": "x"},
        {"userId": "8", "sessionId": 2.5, "length": None}])
    raw = read_json_by_name(spark, os.path.join(scratch, "log"), ["userId", "sessionId", "length", "level"])
    schema = "userId bigint, sessionId int, length double, level string"
    got = sorted((tuple(r) for r in conform_to_schema(raw, schema).collect()), key=repr)
    assert got == sorted([(None, 4, None, None), (7, 3, 200.5, None), (8, 3, None, None)], key=repr)
    flags = sorted(r.bad for r in raw.select(conform_failures(raw, schema).alias("bad")).collect())
    assert flags == [False, False, True]


def test_stage_by_paths_from_gzip(spark, scratch):
    _jsonl(os.path.join(scratch, "cards", "c.json.gz"), [
        {"id": "c1", "legalities": {"modern": "legal"}, "artist_ids": ["a", "b"], "cmc": 2.0},
        {"id": "c2", "legalities": {}, "artist_ids": [], "cmc": "x"}], compress=True)
    cols = [("id", "$.id", "string"), ("modern_legal", "$.legalities.modern", "string"),
            ("first_artist", "$.artist_ids[0]", "string"), ("cmc", "$.cmc", "double")]
    got = sorted(tuple(r) for r in read_json_paths(spark, os.path.join(scratch, "cards"), cols).collect())
    assert got == [("c1", "legal", "a", 2.0), ("c2", None, None, None)]


def test_json_array_document(spark, scratch):
    path = os.path.join(scratch, "arr.json")
    with open(path, "w") as f:
        json.dump([{"id": "1", "name": "A", "extra": 1}, {"id": "2"}], f)
    got = sorted(tuple(r) for r in read_json_array(spark, path, "id string, name string").collect())
    assert got == [("1", "A"), ("2", None)]


def test_csv_round_trips_keep_quotes_blanks_and_nulls(spark, scratch):
    # Made-up rows with commas, doubled quotes, trailing blanks and nulls.
    df = spark.createDataFrame([('The "Big" Band', "Town, ST", 1), ("Solo  ", None, 2)], "a string, b string, n int")
    write_csv_quoted(df, os.path.join(scratch, "q"))
    files = [f for f in os.listdir(os.path.join(scratch, "q")) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(scratch, "q", files[0])) as f:
        assert f.readline().strip() == '"a","b","n"'
    back = read_csv_files(spark, os.path.join(scratch, "q"), "a string, b string, n int")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    write_csv_gzip(df, os.path.join(scratch, "g"))
    assert any(f.endswith(".csv.gz") for f in os.listdir(os.path.join(scratch, "g")))
    back = read_csv_files(spark, os.path.join(scratch, "g"), "a string, b string, n int")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_jsonl_gzip_keeps_nulls_and_lake_recovers_partitions(spark, scratch):
    df = spark.createDataFrame([(1, None, 2024, 3), (2, "x", 2024, 4)], "id int, v string, year int, month int")
    write_jsonl_gzip(df, os.path.join(scratch, "j"))
    assert spark.read.text(os.path.join(scratch, "j")).where(F.col("value").contains('"v":null')).count() == 1
    write_partitioned(df, os.path.join(scratch, "lake"), ["year", "month"])
    assert os.path.isdir(os.path.join(scratch, "lake", "year=2024", "month=3"))
    back = read_lake_table(spark, os.path.join(scratch, "lake"))
    assert sorted((r.id, r.year, r.month) for r in back.collect()) == [(1, 2024, 3), (2, 2024, 4)]


def test_row_filters_and_reject_budget(spark):
    df = spark.createDataFrame([(1, "NextSong", "a"), (2, "Home", None), (3, "NextSong", "")],
                               "k int, page string, s string")
    assert [r.k for r in filter_equals(df, page="NextSong").collect()] == [1, 3]
    assert [r.k for r in filter_not_null(df, "s").collect()] == [1, 3]
    assert sorted(r.k for r in filter_not_in(df, "s", ["a"]).collect()) == [2, 3]
    assert [r.k for r in preview_rows(df, 2, ["k"]).collect()] == [1, 2]
    assert project_rename(df, {"key": "k"}, {"src": "x"}).columns == ["key", "src"]
    ok, n = split_rejects(df, F.col("s").isNull(), budget=2)
    assert (ok.count(), n) == (2, 1)
    with pytest.raises(RejectBudgetError):
        split_rejects(df, F.col("s").isNull() | (F.col("s") == ""), budget=2)


def test_partitioned_write_spreads_small_inputs_and_restores_the_setting(spark, scratch):
    from starloom.session import spread_partitioned_write

    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(key, None)
    # Forty small partition folders from a tiny input: every row lands in its
    # folder and the session setting is unchanged afterwards, also after an error.
    df = spark.range(400).select((F.col("id") % 40).alias("k"), F.col("id"))
    write_partitioned(df, os.path.join(scratch, "t"), ["k"])
    back = read_lake_table(spark, os.path.join(scratch, "t"))
    assert back.count() == 400 and back.select("k").distinct().count() == 40
    assert spark.conf.get(key, None) == before
    with pytest.raises(RuntimeError):
        with spread_partitioned_write(spark):
            assert spark.conf.get(key) == "1b"
            raise RuntimeError("made up for the test")
    assert spark.conf.get(key, None) == before
