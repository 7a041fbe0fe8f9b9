"""Statistics against worked values, a closed-form t distribution and NumPy."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import duck_result
from minidata import T0, annual_rates, countries, dec, write_dataset
from strata.functions.numeric import pearson_p_value, student_t_two_sided
from strata.plans import analytics


def t_two_sided(t, v):
    """P(|T| > |t|) for integer degrees of freedom (Abramowitz and Stegun 26.7.3-4)."""
    th = math.atan(abs(t) / math.sqrt(v))
    c, s = math.cos(th), math.sin(th)
    if v % 2 == 1:
        if v == 1:
            a = 2 * th / math.pi
        else:
            term = total = c
            for k in range(1, (v - 3) // 2 + 1):
                term *= c * c * (2 * k) / (2 * k + 1)
                total += term
            a = 2 / math.pi * (th + s * total)
    else:
        term = total = 1.0
        for k in range(1, (v - 2) // 2 + 1):
            term *= c * c * (2 * k - 1) / (2 * k)
            total += term
        a = s * total
    return 1 - a


def test_t_tail_matches_closed_form(spark):
    cases = [(-1.1846, 4), (2.0, 1), (0.5, 2), (3.1, 7), (1.96, 30), (12.7062, 1), (2.776, 4), (0.0, 5)]
    df = spark.createDataFrame([(float(t), float(v)) for t, v in cases], "t double, df double")
    got = [r.p for r in df.select(student_t_two_sided(F.col("t"), F.col("df")).alias("p")).collect()]
    for (t, v), p in zip(cases, got):
        assert p == pytest.approx(t_two_sided(t, int(v)), abs=1e-9)


def test_pearson_p_edges(spark):
    df = spark.createDataFrame([(1.0, 5), (-1.0, 4), (0.3, 2), (None, 10), (0.5, 12)], "r double, n long")
    got = [r.p for r in df.select(pearson_p_value(F.col("r"), F.col("n")).alias("p")).collect()]
    r, n = 0.5, 12
    t = r * math.sqrt((n - 2) / (1 - r * r))
    assert got[:4] == [0.0, 0.0, None, None]
    assert got[4] == pytest.approx(t_two_sided(t, n - 2), abs=1e-9)


@pytest.fixture(scope="module")
def worked(tmp_path_factory):
    """Two areas with textbook rates: HV is the control, NO the treated area."""
    later = datetime(2025, 6, 1)
    ue = (annual_rates("NO", 1, {2015: 4.2, 2016: 4.1, 2017: 4.3, 2018: 4.0, 2019: 4.2,
                                 2020: 4.6, 2021: 4.4, 2022: 3.2})
          + annual_rates("HV", 100, {2015: 4.4, 2016: 4.5, 2017: 4.4, 2018: 4.5, 2019: 4.4,
                                     2020: 8.1, 2021: 5.4, 2022: 3.6})
          # an older load of a key (loses), a monthly and a youth row (never annual), an orphan area
          + [(200, "NO", 2020, None, dec(9.9), "total", "AG-NO", datetime(2024, 1, 1)),
             (201, "NO", 2020, 3, dec(9.9), "total", "AG-NO", later),
             (202, "NO", 2020, None, dec(9.9), "15-24", "AG-NO", later),
             (203, "ZZ", 2020, None, dec(9.9), "total", "AG-ZZ", later)])
    d = write_dataset(tmp_path_factory.mktemp("worked"), countries=countries("NO", "HV"), unemployment_facts=ue)
    return d


def test_did_by_entity_uses_rounded_deltas(spark, worked):
    r = {x.country_code: x for x in analytics.did_by_entity(spark, worked).collect()}
    # Name order: 'Area HV' before 'Area NO'.
    assert r["HV"].delta == pytest.approx(1.26) and r["HV"].did_estimate is None
    assert r["NO"].delta == pytest.approx(-0.093) and r["NO"].did_estimate == pytest.approx(-1.353)


CURRENT = """
WITH w AS (SELECT * FROM wage_facts QUALIFY row_number() OVER (PARTITION BY country_code, industry_id, year ORDER BY loaded_at DESC, id DESC) = 1),
e AS (SELECT * FROM employment_facts QUALIFY row_number() OVER (PARTITION BY country_code, industry_id, year ORDER BY loaded_at DESC, id DESC) = 1),
u AS (SELECT * FROM unemployment_facts WHERE month IS NULL AND age_group = 'total' QUALIFY row_number() OVER (PARTITION BY country_code, year, month, age_group ORDER BY loaded_at DESC, id DESC) = 1),
tech AS (SELECT industry_id FROM industries WHERE common_name = 'Technology')
"""


def _series(sf001, sql):
    out = {}
    for cc, x, y in duck_result(sf001, CURRENT + sql)[1]:
        out.setdefault(cc, []).append((float(x), float(y)))
    return out


def test_text_format_rounding(spark):
    from strata.functions.text import grouped_number

    df = spark.createDataFrame([(1234567.5,), (-0.004,), (2.675,), (-1234.5,), (0.0,)], "v double")
    out = [r[0] for r in df.select(grouped_number(F.col("v"), 0, True), grouped_number(F.col("v"), 2, False)).collect()]
    assert out == ["+1,234,568", "0", "+3", "-1,234", "0"]
    two = [r[0] for r in df.select(grouped_number(F.col("v"), 2, False)).collect()]
    assert two == ["1,234,567.50", "0.00", "2.67", "-1,234.50", "0.00"]


def test_order_and_partitioning_do_not_matter(spark, sf001):
    a = analytics.growth_outliers(spark, sf001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = analytics.growth_outliers(spark, sf001)
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_ts_constant(spark):
    assert T0.year == 2025


def test_youth_share_trend_worked(spark, tmp_path):
    def youth(code, start_id, rates, loaded=T0):
        return [(start_id + i, code, y, None, dec(r), "15-24", f"AG-{code}", loaded) for i, (y, r) in enumerate(rates.items())]

    later = datetime(2025, 6, 1)
    ue = (annual_rates("AA", 1, {2018: 4.0, 2019: 4.0, 2020: 4.0, 2021: 0.0})
          + youth("AA", 10, {2018: 8.0, 2019: 10.0, 2020: 12.0, 2021: 5.0})
          # a newer load replaces 2020's youth rate; a monthly youth row never counts
          + [(20, "AA", 2020, None, dec(12.0), "15-24", "AG-AA", later),
             (21, "AA", 2020, 4, dec(40.0), "15-24", "AG-AA", later)]
          + annual_rates("BB", 30, {2019: 5.0}) + youth("BB", 40, {2019: 9.0})
          + annual_rates("CC", 50, {2018: 2.0, 2019: 4.0}) + youth("CC", 60, {2018: 6.0, 2019: 12.0}))
    d = write_dataset(tmp_path / "youth", countries=countries("AA", "BB", "CC"), unemployment_facts=ue)
    got = {r.country_code: r for r in analytics.youth_share_trend(spark, d).collect()}
    assert set(got) == {"AA", "BB", "CC"}
    a = got["AA"]
    assert (a.n_years, a.first_year, a.last_year, a.pulling_away) == (3, 2018, 2020, True)
    assert a.slope == pytest.approx(0.5) and a.intercept == pytest.approx(2.0 - 0.5 * 2018)
    b = got["BB"]
    assert (b.n_years, b.slope, b.pulling_away) == (1, None, None)
    c = got["CC"]
    assert c.slope == pytest.approx(0.0) and c.pulling_away is False


def test_employment_concentration_worked(spark, tmp_path):
    def emp(i, code, ind, year, count, loaded=T0):
        return (i, code, ind, year, count, None, f"AG-{code}", loaded)

    later = datetime(2025, 6, 1)
    ef = [emp(1, "AA", 6, 2020, 100), emp(2, "AA", 1, 2020, 60), emp(3, "AA", 2, 2020, 10),
          # a newer load raises manufacturing to 40; an industry missing from the dimension never counts
          emp(4, "AA", 2, 2020, 40, later), emp(5, "AA", 99, 2020, 500),
          emp(6, "BB", 1, 2020, 30), emp(7, "BB", 2, 2020, None),
          emp(8, "CC", 1, 2020, 0), emp(9, "CC", 2, 2020, 0)]
    d = write_dataset(tmp_path / "conc", countries=countries("AA", "BB", "CC"), employment_facts=ef)
    got = {r.country_code: r for r in analytics.employment_concentration(spark, d).collect()}
    assert set(got) == {"AA", "BB", "CC"}
    a = got["AA"]
    assert (a.year, a.n_industries, a.total_employment) == (2020, 2, 100)
    assert a.hhi == pytest.approx(0.52) and a.effective_industries == pytest.approx(1 / 0.52)
    b = got["BB"]
    assert (b.n_industries, b.total_employment, b.hhi, b.effective_industries) == (1, 30, 1.0, 1.0)
    c = got["CC"]
    assert (c.n_industries, c.total_employment, c.hhi, c.effective_industries) == (2, 0, None, None)
