"""Distributed global order: row numbers, previous rows and exact quantiles."""

import numpy as np
import pytest

from strata.operators.ordering import exact_quantiles, global_row_number, with_previous


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_global_row_number_is_a_dense_order(spark, parts):
    rows = [(i, float((i * 37) % 101)) for i in range(500)]
    df = spark.createDataFrame(rows, "k INT, v DOUBLE")
    out = global_row_number(df, ["v", "k"], partitions=parts).collect()
    got = [r.k for r in sorted(out, key=lambda r: r._rn)]
    assert [r._rn for r in sorted(out, key=lambda r: r._rn)] == list(range(1, 501))
    assert got == [k for k, _ in sorted(rows, key=lambda r: (r[1], r[0]))]


def test_with_previous(spark):
    df = spark.createDataFrame([("b", 2.0), ("a", 1.0), ("d", None), ("c", 3.0)], "name STRING, x DOUBLE")
    out = {r.name: r.prev for r in with_previous(df, "x", ["name"], "prev").collect()}
    assert out == {"a": None, "b": 1.0, "c": 2.0, "d": 3.0}


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    groups = {"many": rng.integers(0, 50, 999).astype(float), "one": np.array([4.5]),
              "ties": np.array([1.0, 1.0, 1.0, 2.0]), "two": np.array([10.0, 20.0])}
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals] + [("many", None), ("nulls", None)]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    qs = [0.25, 0.5, 0.75]
    got = {(r.g, r.q): r.quantile for r in exact_quantiles(df, ["g"], "v", qs).collect()}
    for g, vals in groups.items():
        for q in qs:
            assert got[(g, q)] == pytest.approx(float(np.quantile(vals, q)))
    assert not any(g == "nulls" for g, _ in got)


def test_previous_within_hot_group(spark):
    from strata.operators.ordering import previous_within

    rows = [("hot", i, float(i % 7)) for i in range(900)] + [("a", i, float(i)) for i in range(3)] + [(None, 1, 5.0), (None, 2, 6.0)]
    df = spark.createDataFrame(rows, "k STRING, t INT, v DOUBLE")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        out = {(r.k, r.t): r.prev_v for r in previous_within(df, ["k"], ["t"], {"v": "prev_v"}).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = {}
    for k in ("hot", "a", None):
        g = sorted((t, v) for kk, t, v in rows if kk == k)
        for i, (t, _) in enumerate(g):
            want[(k, t)] = g[i - 1][1] if i else None
    assert out == want
