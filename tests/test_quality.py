"""Quality checks, constraint reports, duplicates and profiles on seeded defects."""

import pytest

from starloom.operators.profile import profile_columns
from starloom.operators.quality import (
    QualityCheckError, SuiteSpec, check_sql, constraint_violations, duplicate_surplus, quality_report,
    run_quality_suite,
)


def test_checks_on_an_empty_table(spark):
    empty = spark.createDataFrame([], "k int")
    spec = SuiteSpec(has_rows=["t"], not_null=[("t", "k")], unique=[("t", "k")])
    got = {(r.check_name): (r.observed, r.passed) for r in quality_report({"t": empty}, spec).collect()}
    assert got == {"has_rows": (0, False), "not_null": (0, True), "unique": (0, True)}


def test_unique_duplicates_and_profile_on_values_with_nulls(spark):
    df = spark.createDataFrame([(1,), (None,), (None,), (2,)], "k int")
    spec = SuiteSpec(has_rows=[], not_null=[("t", "k")], unique=[("t", "k")])
    got = {(r.check_name): (r.observed, r.passed) for r in quality_report({"t": df}, spec).collect()}
    assert got == {"not_null": (2, False), "unique": (0, True)}
    assert duplicate_surplus(df).first().surplus == 1
    prof = profile_columns(df).first()
    assert (prof.duplicate_share, prof.null_share, prof.samples) == (0.25, 0.5, ["1", "2"])


def test_suite_raises_naming_failed_checks(spark):
    df = spark.createDataFrame([(1,), (1,)], "k int")
    with pytest.raises(QualityCheckError, match=r"unique\(t\.k\)"):
        run_quality_suite(spark, {"t": df}, SuiteSpec(has_rows=["t"], not_null=[], unique=[("t", "k")]))


def test_check_sql_gate(spark):
    t = spark.createDataFrame([(1,)], "k int")
    assert check_sql(spark, "SELECT count(*) FROM {t}", t=t)
    with pytest.raises(QualityCheckError):
        check_sql(spark, "SELECT max(k) FROM {t} WHERE k > 5", t=t)


def test_constraint_violations(spark):
    fact = spark.createDataFrame([(1, 10), (2, 11), (2, None), (None, 10)], "id int, fk int")
    dim = spark.createDataFrame([(10,)], "fk int")
    got = sorted(tuple(r) for r in constraint_violations(
        {"f": fact, "d": dim}, {"f": "id"}, [("f", "fk", "d", "fk")]).collect())
    assert got == [("f", "foreign_key", "fk", "11", 1), ("f", "not_null", "id", None, 1),
                   ("f", "primary_key", "id", "2", 2)]
