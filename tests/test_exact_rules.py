"""Ties in index and outlier rules, and the one rule for valid JSON bodies. All figures are made up."""

import json

from minidata import T0, countries, dec, write_dataset
from pyspark.sql import functions as F

from strata.functions.json import is_json_object
from strata.plans import analytics, landing


def wages(rows):
    return [(i, area, 1, year, None, "IUD_annual", dec(wage), "made up", T0) for i, (area, year, wage) in enumerate(rows)]


def test_index_rounds_an_exact_tie_away_from_zero(spark, tmp_path):
    d = write_dataset(tmp_path / "d", countries=countries("AA", "BB", "CC"),
                      wage_facts=wages([("AA", 2020, 667), ("BB", 2020, 666), ("CC", 2020, 667)]))
    found = {r.country_code: float(r.index_vs_average) for r in analytics.wage_index(spark, d).collect()}
    assert found == {"AA": 100.1, "BB": 99.9, "CC": 100.1}


def test_growth_exactly_one_deviation_away_is_normal(spark, tmp_path):
    rows = []
    for i in range(40):  # growth of a, a + 10 and a + 20 %: the outer two lie one deviation from the mean
        wage, area = 1_000_000, f"{chr(65 + i // 26)}{chr(65 + i % 26)}"
        for year, growth in enumerate((0, i, i + 10, i + 20), 2018):
            wage = wage * (100 + growth) / 100
            rows.append((area, year, round(wage, 2)))
    d = write_dataset(tmp_path / "d", countries=countries(*sorted({r[0] for r in rows})), wage_facts=wages(rows))
    assert {r.classification for r in analytics.growth_outliers(spark, d).collect()} == {"normal"}


def test_growth_beyond_one_deviation_is_an_outlier(spark, tmp_path):
    series = [("AA", 2018, 100), ("AA", 2019, 101), ("AA", 2020, 102.01), ("AA", 2021, 103.03), ("AA", 2022, 206.06)]
    d = write_dataset(tmp_path / "d", countries=countries("AA"), wage_facts=wages(series))
    found = {r.year: r.classification for r in analytics.growth_outliers(spark, d).collect()}
    assert found[2022] == "high outlier" and found[2020] == "normal"


def test_only_a_whole_text_that_is_one_object_is_valid(spark):
    # the broken bodies are made up for the test
    bodies = ['{"a": 1}', ' {"status": "x"} ', '{}', '{"a": 1} xyz', '{"a": 1}, {"b": 2}', '{"a": 1', '[1]', '"text"', 'xyz', '', None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    found = [r.ok for r in df.select("i", is_json_object(F.col("body")).alias("ok")).orderBy("i").collect()]
    assert [bool(x) for x in found] == [True] * 3 + [False] * 8


def test_large_bundle_is_kept_and_text_after_the_json_is_not(spark, tmp_path):
    note = "x" * 1_000_000
    body = json.dumps({"status": "REQUEST_SUCCEEDED", "message": [note] * 140, "Results": {"series": [
        {"seriesID": "S1", "data": [{"year": "2020", "period": "M01", "periodName": "January", "value": "4.5"}]}]}})
    rows = [(1, "AA", T0, T0, body), (2, "AA", T0, T0, '{"status": "REQUEST_SUCCEEDED"} xyz')]  # the second is damaged on purpose
    d = write_dataset(tmp_path / "d", series_docs=rows)
    assert [(r.doc_id, r.reason) for r in landing.landing_validation(spark, d).collect()] == [(2, "invalid_json")]
    assert [r.value for r in landing.series_flatten(spark, d).collect()] == [4.5]
