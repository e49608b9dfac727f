"""Scalar rules: hours to close, buckets, CPT mapping, method lists, code forms."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ambientlens.functions import expressions as X
from ambientlens.plans.quality import cpt_form
from ambientlens.plans.reports import CLOSURE_BUCKETS


def one(spark, expr, schema, *values):
    return spark.createDataFrame([values], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "start, close, hours",
    [
        ("2024-01-01 10:00:00", "2024-01-02 10:59:00", 24),
        ("2024-01-01 10:59:00", "2024-01-02 11:00:00", 25),
        ("2024-01-01 11:01:00", "2024-01-01 10:59:00", -1),
        ("2024-01-01 00:00:00", "2024-01-04 00:00:00", 72),
        ("2024-02-28 23:59:00", "2024-03-01 00:00:00", 25),
        ("2024-01-01 10:00:00", None, None),
    ],
)
def test_closure_hours_counts_hour_boundaries(spark, start, close, hours):
    s = dt.datetime.fromisoformat(start)
    c = dt.datetime.fromisoformat(close) if close else None
    got = one(spark, X.closure_hours("s", "c"), "s timestamp_ntz, c timestamp_ntz", s, c)
    assert got == hours


@pytest.mark.parametrize("hours, bucket", [(-5, 0), (24, 0), (25, 1), (48, 1), (49, 2), (72, 2), (73, 3)])
def test_buckets_are_disjoint(spark, hours, bucket):
    df = spark.createDataFrame([(hours,)], "h int")
    hits = [df.select(cond(F.col("h")).alias("x")).first()["x"] for _, cond in CLOSURE_BUCKETS]
    assert hits == [i == bucket for i in range(4)]


@pytest.mark.parametrize(
    "code, wrvu",
    [
        ("99213", "1.30"), (" 99213", "1.30"), ("099213", "1.30"), ("99205", "3.50"), ("99211", "0.18"),
        ("99213.0", "0.00"), ("", "0.00"), (None, "0.00"), ("G2211", "0.00"), ("99499", "0.00"),
        ("99999999999999", "0.00"),
    ],
)
def test_mapped_wrvu(spark, code, wrvu):
    assert one(spark, X.mapped_wrvu("c"), "c string", code) == Decimal(wrvu)


def test_detection_methods_keep_trailing_separator(spark):
    df = spark.createDataFrame([(1, 0, 1, 1), (0, 0, 0, 0)], "a int, b int, c int, d int")
    got = [r["m"] for r in df.select(X.detection_methods("a", "b", "c", "d").alias("m")).collect()]
    assert got == ["SDE, ATTR, DXR, ", ""]


@pytest.mark.parametrize(
    "code, form",
    [
        (None, "null"), ("", "empty"), ("   ", "empty"), (" 99213", "padded"), ("99213 ", "padded"),
        ("099214", "leading_zero"), ("99213.0", "decimal"), ("G2211", "alphanumeric"), ("99213", "digits"),
        ("99-213", "other"),
    ],
)
def test_cpt_forms(spark, code, form):
    assert one(spark, cpt_form("c"), "c string", code) == form


def test_week_start_is_monday(spark):
    got = one(spark, X.week_start("d"), "d date", dt.date(2024, 1, 7))
    assert got == dt.date(2024, 1, 1)


def test_pct_is_null_on_zero(spark):
    assert one(spark, X.pct("a", "b"), "a bigint, b bigint", 3, 0) is None
    assert one(spark, X.pct("a", "b"), "a bigint, b bigint", 3, 2) == 150.0
