"""Column functions on hand-built values, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from starloom.functions import (
    calendar_parts, clean_blanks, epoch_millis, epoch_seconds, fit_to_bytes, hash_key, is_weekday,
    json_array_get, json_array_length, map_values, normalize_key, signed_int, split_field, timestamp_text,
    to_int_rounded, weekday_monday0, weekday_sunday0,
)


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first().x


def test_epoch_conversions_keep_or_cut_milliseconds(spark):
    assert one(spark, epoch_millis("v"), 1541106106796, "v bigint") == dt.datetime(2018, 11, 1, 21, 1, 46, 796000)
    assert one(spark, epoch_seconds("v"), 1541106106796, "v bigint") == dt.datetime(2018, 11, 1, 21, 1, 46)


def test_epoch_conversion_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert one(spark, epoch_millis("v"), 0, "v bigint") == dt.datetime(1970, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_calendar_parts_use_iso_week(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 5),)], "t timestamp_ntz")
    row = df.select(*[v.alias(k) for k, v in calendar_parts("t").items()]).first()
    assert (row.hour, row.day, row.week, row.month, row.year) == (5, 31, 1, 12, 2018)


def test_weekday_styles_on_a_sunday(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 11, 4),)], "t timestamp_ntz")
    row = df.select(weekday_monday0("t").alias("a"), weekday_sunday0("t").alias("b"), is_weekday("t").alias("c")).first()
    assert (row.a, row.b, row.c) == (6, 0, False)


def test_hash_key_concatenates_without_separator_and_null_gives_null(spark):
    df = spark.createDataFrame([(7, dt.datetime(2018, 11, 1, 21, 1, 46)), (None, dt.datetime(2018, 11, 1))],
                               "s bigint, t timestamp_ntz")
    keys = [r.k for r in df.select(hash_key(F.col("s"), timestamp_text("t")).alias("k")).collect()]
    assert keys == ["285ad90f81824115208fbe100532c7f2", None]


def test_clean_blanks(spark):
    df = spark.createDataFrame([("",), ("  ",), (" a ",), ("b\t\n",), (None,)], "v string")
    assert [r.x for r in df.select(clean_blanks("v").alias("x")).collect()] == [None, None, " a", "b", None]


def test_clean_blanks_trims_only_white_space_at_the_end(spark):
    df = spark.createDataFrame([("é\t \n",), ("é",), ("a b",), ("a\u00a0",), ("a\x00",), ("\v\f\r",), (" 😀 ",)], "v string")
    assert [r.x for r in df.select(clean_blanks("v").alias("x")).collect()] == ["é", "é", "a b", "a\u00a0", "a\x00", None, " 😀"]


def test_fit_to_bytes_never_splits_a_character(spark):
    df = spark.createDataFrame([("aé",), ("ab",), ("a€b",), ("😀x",), (None,)], "v string")
    assert [r.x for r in df.select(fit_to_bytes("v", 2).alias("x")).collect()] == ["a", "ab", "a", "", None]
    assert [r.x for r in df.select(fit_to_bytes("v", 4).alias("x")).collect()] == ["aé", "ab", "a€", "😀", None]


def test_number_text_conversions(spark):
    df = spark.createDataFrame([(2.5, "+2"), (-2.5, "-1"), (1.49, "x"), (None, None)], "c double, m string")
    got = [(r.a, r.b) for r in df.select(to_int_rounded("c").alias("a"), signed_int("m").alias("b")).collect()]
    assert got == [(3, 2), (-3, -1), (1, None), (None, None)]


def test_split_field_and_json_arrays(spark):
    df = spark.createDataFrame([("Ann & Bo", '["x","y"]'), ("Cy", "not json")], "a string, j string")
    got = df.select(split_field("a", "&", 2).alias("p"), json_array_length("j").alias("n"),
                    json_array_get("j", 1).alias("e")).collect()
    assert [(r.p, r.n, r.e) for r in got] == [("Bo", 2, "y"), ("", None, None)]


def test_normalize_key_and_map_values(spark):
    df = spark.createDataFrame([(" AbC ", "cardmarket"), ("x", "unknown"), (None, None)], "n string, s string")
    got = df.select(normalize_key("n").alias("k"), map_values("s", {"cardmarket": "EUR"}).alias("c")).collect()
    assert [(r.k, r.c) for r in got] == [("abc", "EUR"), ("x", None), (None, None)]
