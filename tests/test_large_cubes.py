"""Cubes with many cells decode in a session of ordinary size, in both forms of `value`."""

import json

import pytest
from pyspark.sql import functions as F

from strata.sources.jsonstat import decode_cells, parse_cubes

SCHEMA = "doc_id long, country_code string, table_code string, fetched_at timestamp_ntz, body string"


def cube(side, value):
    """A made-up cube of `side` x `side` cells."""
    dims = {d: {"category": {"index": {f"{d}{i}": i for i in range(side)}}} for d in ("a", "b")}
    return json.dumps({"class": "dataset", "id": ["a", "b"], "size": [side, side], "dimension": dims, "value": value})


def decoded(spark, body):
    return decode_cells(parse_cubes(spark.createDataFrame([(1, "XX", "T", None, body)], SCHEMA)))


@pytest.mark.parametrize("form", ["array", "object"])
def test_ninety_thousand_cells(spark, form):
    values = [None if i % 7 == 0 else i for i in range(90_000)]
    value = values if form == "array" else {str(i): v for i, v in enumerate(values) if v is not None}
    wrong = F.when(F.col("position") % 7 != 0, F.col("position").cast("double"))
    place = F.concat(F.lit("a"), F.floor(F.col("position") / 300), F.lit("b"), F.col("position") % 300)
    found = decoded(spark, cube(300, value)).agg(
        F.count("*"), F.count_distinct("position"), F.count_if(~F.col("value").eqNullSafe(wrong)),
        F.count_if(F.concat(F.col("coords")[0]["code"], F.col("coords")[1]["code"]) != place)).first()
    assert tuple(found) == (90_000, 90_000, 0, 0)


def test_sparse_cube_with_a_huge_size(spark):
    value = {"5": 1, "99999999": 2, "x": 3, "-1": 4, "07": 5, "100000000": 6}
    body = json.loads(cube(1, value)) | {"size": [10_000, 10_000]}
    found = decoded(spark, json.dumps(body)).select("position", "value")
    assert [tuple(r) for r in found.limit(7).collect()] == [(i, 1.0 if i == 5 else None) for i in range(7)]


def test_object_without_values_still_has_cells(spark):
    found = decoded(spark, cube(2, {})).select("position", "value").collect()
    assert [tuple(r) for r in found] == [(i, None) for i in range(4)]


@pytest.mark.parametrize("value", [{"3": 7}, {"0": 1, "3": 7}, [1, None, None, 7]])
def test_cells_selected_by_code(spark, value):
    codes = F.transform("coords", lambda c: c["code"])
    found = decoded(spark, cube(2, value)).where(codes == F.array(F.lit("a1"), F.lit("b1"))).select("position", "value")
    assert [tuple(r) for r in found.collect()] == [(3, 7.0)]
