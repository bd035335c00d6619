"""Column expressions: timestamps, exact rounding, text folding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cranklog.functions import avg_half_up, fold_type, half_up_div, hours_hundredths, instant, is_readable, km_hundredths, safe_type


def test_instants(spark):
    values = [
        ("2024-03-01T00:30:00+02:00", dt.datetime(2024, 2, 29, 22, 30)),
        ("2025-04-11T10:51:27.196Z", dt.datetime(2025, 4, 11, 10, 51, 27, 196000)),
        ("0001-01-01T00:00:00Z", None),
        ("2024-02-30T00:00:00Z", None),
        ("2024-03-01 00:30:00Z", None),
        ("garbage", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(v,) for v, _ in values], "s string")
    got = [r.t for r in df.select(instant("s").alias("t")).collect()]
    assert got == [e for _, e in values]
    readable = [r.r for r in df.select(is_readable("s").alias("r")).collect()]
    assert readable == [True, True, True, False, False, False, False, False]


def test_exact_half_up(spark):
    df = spark.createDataFrame([(1005.0, 5400, -7), (1004.9999, 18, 7), (1234560.0, 17, None)], "d double, t long, n long")
    rows = df.select(km_hundredths("d").alias("km"), hours_hundredths("t").alias("h"), half_up_div("n", 2).alias("n2")).collect()
    assert [(r.km, r.h, r.n2) for r in rows] == [(101, 150, -4), (100, 1, 4), (123456, 0, None)]


def test_average_rounds_once_on_exact_sum(spark):
    df = spark.createDataFrame([(1,), (2,), (2,)], "x long")
    assert df.agg(avg_half_up("x", 0).alias("a")).collect()[0].a == 2.0
    empty = spark.createDataFrame([(None,)], "x long")
    assert empty.agg(avg_half_up("x").alias("a")).collect()[0].a is None


def test_type_text(spark):
    df = spark.createDataFrame([(" Brake  Pad\t",), ("cable/housing",), ("tire ",)], "t string")
    rows = df.select(fold_type("t").alias("f"), safe_type("t").alias("s")).collect()
    assert [(r.f, r.s) for r in rows] == [("brake pad", "-Brake--Pad\t"), ("cable/housing", "cable-housing"), ("tire", "tire-")]
    assert df.select(F.count("*")).collect()[0][0] == 3


def test_division_of_large_numbers_rounds_exactly(spark):
    row = spark.range(1).select(half_up_div(F.lit(5_000_000), F.lit(10_000_001)), half_up_div(F.lit(5_000_001), F.lit(10_000_001)), half_up_div(F.lit(-5), F.lit(2)))
    assert tuple(row.first()) == (0, 1, -3)
