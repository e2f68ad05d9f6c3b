"""Joins, picks, load modes, keys and nesting on small hand-built tables."""

from pyspark.sql import functions as F
from pyspark.sql import Window

from starloom.operators.joins import join_case_insensitive, join_rounded, lookup_first_match
from starloom.operators.keys import sequence_key
from starloom.operators.loads import (
    load_delete_insert, load_insert_ignore, load_last_write_wins, load_upsert_columns, replace_day,
)
from starloom.operators.nested import flatten_leaves, key_census, zip_explode
from starloom.operators.pick import first_per_key, last_per_key

SONG = "title string, artist_name string, duration double, song_id string, artist_id string"
PLAY = "song string, artist string, length double"


def _matches(spark, songs, plays):
    s = spark.createDataFrame(songs, SONG)
    p = spark.createDataFrame(plays, PLAY)
    pairs = [("song", "title"), ("artist", "artist_name")]
    one = lookup_first_match(p, s, pairs + [("length", "duration")], ["song_id", "artist_id"], ["song_id"])
    ci = join_case_insensitive(p, s, pairs, [("length", "duration")])
    rd = join_rounded(p, s, pairs, [("length", "duration")], "left")
    return ([r.song_id for r in one.collect()], [r.song_id for r in ci.collect()],
            sorted((r.song_id or "") for r in rd.collect()))


def test_join_variants_on_case(spark):
    got = _matches(spark, [("Tide", "Mira", 200.25, "S1", "A1")], [("Tide", "MIRA", 200.25)])
    assert got == ([None], ["S1"], [""])


def test_join_variants_on_duration(spark):
    got = _matches(spark, [("Tide", "Mira", 200.25, "S1", "A1")], [("Tide", "Mira", 200.375)])
    assert got == ([None], [], ["S1"])


def test_join_variants_on_shared_songs(spark):
    songs = [("Tide", "Mira", 200.25, "S2", "A1"), ("Tide", "Mira", 200.25, "S1", "A1")]
    one, ci, rd = _matches(spark, songs, [("Tide", "Mira", 200.25)])
    assert (one, sorted(ci), rd) == (["S1"], ["S1", "S2"], ["S1", "S2"])


def test_picks_first_and_last_with_null_values(spark):
    df = spark.createDataFrame([(7, 1, "Lee", "free"), (7, 2, "Kim", None), (8, 1, "Al", "paid")],
                               "k int, o int, name string, level string")
    first = {r.k: (r.name, r.level) for r in first_per_key(df, ["k"], ["o"]).collect()}
    last = {r.k: (r.name, r.level) for r in last_per_key(df, ["k"], ["o"]).collect()}
    assert first == {7: ("Lee", "free"), 8: ("Al", "paid")}
    assert last == {7: ("Kim", None), 8: ("Al", "paid")}


def test_delete_insert_keeps_null_keys(spark):
    t = spark.createDataFrame([(1, "t"), (2, "t"), (None, "t")], "k int, v string")
    b = spark.createDataFrame([(2, "b"), (2, "b2"), (None, "b")], "k int, v string")
    got = sorted((r.k or 0, r.v) for r in load_delete_insert(t, b, "k").collect())
    assert got == [(0, "b"), (0, "t"), (1, "t"), (2, "b"), (2, "b2")]


def test_insert_ignore_and_last_write_wins(spark):
    t = spark.createDataFrame([(1, "a", 0)], "k int, v string, o int")
    b = spark.createDataFrame([(1, "b", 1), (2, "c", 2), (2, "d", 3)], "k int, v string, o int")
    ignore = load_insert_ignore(t.drop("o"), b, "k", ["o"], ["v"])
    assert sorted(tuple(r) for r in ignore.collect()) == [(1, "a"), (2, "c")]
    lww = load_last_write_wins(t, b, ["k"], ["o"])
    assert sorted((r.k, r.v) for r in lww.collect()) == [(1, "b"), (2, "d")]


def test_keyed_loads_are_idempotent(spark):
    t = spark.createDataFrame([(1, "a", 0)], "k int, v string, o int")
    b = spark.createDataFrame([(1, "b", 1), (2, "c", 2)], "k int, v string, o int")
    once = load_last_write_wins(t, b, ["k"], ["o"])
    twice = load_last_write_wins(once, b, ["k"], ["o"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    once = load_insert_ignore(t.drop("o"), b, "k", ["o"], ["v"])
    twice = load_insert_ignore(once, b, "k", ["o"], ["v"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_upsert_takes_last_level_even_null(spark):
    t = spark.createDataFrame([(7, "Lee", "free")], "k int, name string, level string")
    b = spark.createDataFrame([(7, "Kim", "paid", 1), (7, "Kim", None, 2), (9, "Al", "free", 1)],
                              "k int, name string, level string, o int")
    got = {r.k: (r.name, r.level) for r in load_upsert_columns(t, b, "k", ["o"], ["name"], ["level"]).collect()}
    assert got == {7: ("Lee", None), 9: ("Al", "free")}


def test_replace_day_with_empty_batch_empties_it(spark):
    t = spark.createDataFrame([("2024-03-01", 1), ("2024-03-02", 2)], "d string, v int").withColumn("d", F.to_date("d"))
    b = t.where("false")
    got = [r.v for r in replace_day(t, b, "d", "2024-03-02").collect()]
    assert got == [1]


def test_sequence_key_equals_a_global_row_number(spark):
    rows = [(i % 7, (i * 13) % 11, i) for i in range(500)] + [(3, 3, 3)] * 5
    df = spark.createDataFrame(rows, "a int, b int, c int")
    got = sorted(tuple(r) for r in sequence_key(df, ["a", "b", "c"], "id", partitions=6).collect())
    expected = sorted(tuple(r) for r in df.withColumn("id", F.row_number().over(Window.orderBy("a", "b", "c"))).collect())
    assert got == expected


def test_flatten_leaves_and_census(spark):
    df = spark.createDataFrame([("u", '{"a": {"b": 1, "c": {}}, "d": [1, 2], "e": null, "f": 2.0}'), ("v", "{}")],
                               "id string, doc string")
    leaves = sorted((r.id, tuple(r.path), r.depth, r.value) for r in flatten_leaves(df, "id", "doc").collect())
    assert leaves == [("u", ("a", "b"), 2, "1"), ("u", ("d",), 1, "[1,2]"), ("u", ("e",), 1, "null"),
                      ("u", ("f",), 1, "2.0")]
    census = sorted(tuple(r) for r in key_census(df, "id", "doc").collect())
    assert census == [(1, "a"), (1, "d"), (1, "e"), (1, "f"), (2, "b"), (2, "c")]


def test_key_census_stores_no_level_of_the_documents(spark):
    df = spark.createDataFrame([("u", '{"a": {"b": {"c": 1}}}'), ("v", "[{\"x\": 1}]")], "id string, doc string")
    held = set(spark.sparkContext._jsc.getPersistentRDDs())
    census = key_census(df, "id", "doc")
    assert sorted(tuple(r) for r in census.collect()) == [(1, "a"), (2, "b"), (3, "c")]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) == held


def test_flatten_leaves_stores_no_level_and_keeps_lists_whole(spark):
    df = spark.createDataFrame([("u", '{"a": {"b": [{"c": 1}, {"c": 2}]}}'), ("v", '{"a": {"b": 3}}')], "id string, doc string")
    held = set(spark.sparkContext._jsc.getPersistentRDDs())
    leaves = sorted((r.id, r.value) for r in flatten_leaves(df, "id", "doc").collect())
    assert leaves == [("u", '[{"c":1},{"c":2}]'), ("v", "3")]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) == held
    assert [r.value for r in flatten_leaves(df, "id", "doc", max_depth=1).collect()] == []


def test_zip_explode_pairs_ids_with_names(spark):
    df = spark.createDataFrame([(["x", "y"], "Ann"), (["a", "b", "c", "d"], "P & Q & R & S"), ([], "Z")],
                               "ids array<string>, names string")
    got = sorted((r.id, r.name) for r in zip_explode(df, "ids", "names", cap=3).collect())
    assert got == [("a", "P"), ("b", "Q"), ("c", "R"), ("x", "Ann"), ("y", "")]


def test_numbering_uses_more_tasks_for_more_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    for key, value in (("initialPartitionNum", "50"), ("minPartitionSize", "1b"), ("parallelismFirst", "false")):
        session.conf.set("spark.sql.adaptive.coalescePartitions." + key, value)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    numbered = sequence_key(session.range(20_000), ["id"], "n")
    assert numbered.where("n != id + 1").isEmpty()
    assert numbered.select(F.spark_partition_id()).distinct().count() > 2


def test_adjacent_values_across_partitions_match_lag_and_lead(spark):
    from starloom.operators.keys import adjacent_values

    # One heavy key spread over several range partitions, plus small keys and ties.
    rows = [(1, t, t % 3) for t in range(300)] + [(2, 5, 0), (2, 6, 1), (3, 1, 9)] + [(1, 50, 50 % 3)]
    df = spark.createDataFrame(rows, "k int, t int, v int")
    for direction, fn in (("prev", F.lag), ("next", F.lead)):
        got = sorted((r.k, r.t, r.v, r.adj_v) for r in
                     adjacent_values(df, "k", ["t", "v"], ["v"], direction, partitions=5).collect())
        w = Window.partitionBy("k").orderBy("t", "v")
        exp = sorted((r.k, r.t, r.v, r.a) for r in df.withColumn("a", fn("v").over(w)).collect())
        assert got == exp
