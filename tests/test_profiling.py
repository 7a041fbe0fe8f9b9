"""Profiles and ad-hoc SQL on small tables with worked values."""

from datetime import datetime

import pytest

from minidata import countries, dec, write_dataset
from strata.plans import adhoc, analytics, profiling

T1, T2 = datetime(2025, 1, 1), datetime(2025, 2, 1)


@pytest.fixture(scope="module")
def rates(tmp_path_factory):
    facts = [(1, "AA", 2012, None, dec(4), "total", "x", T2), (2, "AA", 2012, None, dec(9), "total", "x", T1),
             (3, "AA", 2012, 5, None, "total", "x", T2), (4, "ZZ", 2012, None, dec(1), "total", "x", T1),
             (5, "AA", 2009, None, dec(2), None, "x", T1)]
    return write_dataset(tmp_path_factory.mktemp("rates"), unemployment_facts=facts, countries=countries("AA"))


def test_null_profile(spark, rates):
    found = {(r.table_name, r.column_name): (r.data_type, r.n_rows, r.n_null) for r in profiling.null_profile(spark, rates).collect()}
    assert found[("unemployment_facts", "month")] == ("int", 5, 4)
    assert found[("unemployment_facts", "unemployment_rate")] == ("decimal(5,2)", 5, 1)
    assert found[("unemployment_facts", "age_group")] == ("string", 5, 1)
    assert found[("industries", "notes")] == ("string", 3, 3) and found[("wage_facts", "id")] == ("bigint", 0, 0)


def test_sql_with_parameters(spark, rates):
    assert [tuple(r) for r in adhoc.sql_query(spark, rates).collect()] == [("AA", "Area AA", 2012, dec(4))]
    text = "SELECT count(*) AS n FROM unemployment_facts WHERE country_code = :area"
    assert adhoc.sql_query(spark, rates, text, {"area": "AA"}).first().n == 4


def test_approximate_forms_stay_within_their_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = {r.column_name: r for r in profiling.describe_measures(spark, d).collect()}
    for r in profiling.approx_describe(spark, d).collect():
        e = exact[r.column_name]
        assert (r["count"], r.min, r.max) == (e["count"], e.min, e.max) and r.mean == pytest.approx(e["mean"])
        assert e.min <= r.p25 <= r.p50 <= r.p75 <= e.max and r.p50 == pytest.approx(e.p50, rel=0.02)
    means = {r.country_code: r.mean_tech_wage_ppp for r in analytics.median_vs_mean(spark, d).collect()}
    assert {r.country_code: r.mean_tech_wage_ppp for r in analytics.approx_median_vs_mean(spark, d).collect()} == means
