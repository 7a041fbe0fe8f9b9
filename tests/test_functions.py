"""Scalar expressions: rounding modes, guarded arithmetic, coercion, buckets."""

from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions.numeric import (
    coerce_numeric,
    period_bucket,
    round_decimal,
    round_half_even,
    round_half_up,
    safe_div,
)
from strata.operators.harmonise import annualise


def test_rounding_modes(spark):
    df = spark.createDataFrame([(1.005, Decimal("1.005"), 0.125), (2.5, Decimal("2.500"), -2.5)],
                               "d DOUBLE, x DECIMAL(6,3), h DOUBLE")
    r = df.select(round_decimal(F.col("x"), 2).alias("up"), round_half_up(F.col("d"), 2).alias("dup"),
                  round_half_even(F.col("h"), 2).alias("even2"), round_half_even(F.col("h"), 0).alias("even0")).collect()
    assert [x.up for x in r] == [Decimal("1.01"), Decimal("2.50")]
    assert [x.dup for x in r] == [1.01, 2.5]
    assert [x.even2 for x in r] == [0.12, -2.5] and [x.even0 for x in r] == [0.0, -2.0]


def test_guards_and_coercion(spark):
    df = spark.createDataFrame([("3.5", 1.0, 0.0), ("n/a", None, 2.0), ("NaN", 4.0, 2.0)], "t STRING, a DOUBLE, b DOUBLE")
    r = df.select(coerce_numeric(F.col("t")).alias("n"), safe_div(F.col("a"), F.col("b")).alias("q")).collect()
    assert [x.n for x in r] == [3.5, None, None]
    assert [x.q for x in r] == [None, None, 2.0]


def test_period_bucket_and_annualise(spark):
    df = spark.createDataFrame([(2014, "X_hourly"), (2016, "X_monthly"), (2021, "X_annual"), (2030, "x_Annual")],
                               "year INT, tag STRING")
    r = df.select(period_bucket(F.col("year"), {"pre": (2015, 2019), "post": (2020, 2022)}).alias("b"),
                  annualise(F.lit(10.0), F.col("tag")).alias("a")).collect()
    assert [x.b for x in r] == [None, "pre", "post", None]
    assert [x.a for x in r] == [20800.0, 120.0, 10.0, None]
