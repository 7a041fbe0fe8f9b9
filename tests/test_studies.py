"""Studies against plain computations and worked values."""

import random
from datetime import datetime

import numpy as np
import pytest

from minidata import countries, dec, write_dataset
from strata.operators.neighbours import candidates, nearest
from strata.plans import studies
from test_statistics import t_two_sided

T = datetime(2025, 1, 1)


@pytest.mark.parametrize("k, n", [(5, 300), (1, 40), (5, 4), (2, 1), (2, 0)])
def test_nearest_matches_all_pairs(spark, k, n):
    pick = random.Random(n)
    near = [(pick.randrange(-40, 40), pick.randrange(4), pick.randrange(-9, 9)) for _ in range(n)]  # many at one place
    points = {f"p{i:03}": at if i % 9 else tuple(c * 5_000 for c in at) for i, at in enumerate(near)}
    rows = spark.createDataFrame([(name, list(at), "x") for name, at in points.items()], "name string, at array<int>, id string")
    found = {r.name: [tuple(c) for c in r.neighbours] for r in nearest(rows, k, 3, "name").collect()}
    assert found == {a: sorted((sum((x - y) ** 2 for x, y in zip(p, q)), b) for b, q in points.items() if a != b)[:k]
                     for a, p in points.items()}


def test_few_points_are_ranked_for_each(spark):
    pick = random.Random(1)
    places = {tuple(round(pick.gauss(0, 60)) for _ in range(4)) for _ in range(2_000)}
    rows = spark.createDataFrame([(list(at), [str(at)]) for at in places], "at array<long>, ids array<string>")
    # whole cells around a point hold hundreds of others
    assert 6 * len(places) <= candidates(rows, 5, 4).count() <= 40 * len(places)


def test_wage_convergence(spark, tmp_path):
    pick = np.random.default_rng(1)
    wages, expected = [], []
    for area in range(8):
        w0, w1 = dec(pick.uniform(20_000, 80_000)), dec(pick.uniform(60_000, 90_000))
        wages += [(1, area, 2010 + area, w0), (1, area, 2019, None), (1, area, 2020, w1), (1, area, 2021, dec(0))]
        expected.append((np.log(float(w0)), np.log(float(w1 / w0)) / (10 - area)))
    wages += [(6, area, year, dec(100 * (1 + year % 2))) for area in range(3) for year in (2010, 2011)]  # all alike
    wages += [(2, 0, 2010, dec(5)), (2, 1, 2010, dec(5)), (2, 1, 2012, dec(9))]
    areas = [f"A{i}" for i in range(8)]
    facts = [(i, areas[a], industry, year, None, None, w, "x", T) for i, (industry, a, year, w) in enumerate(wages)]
    d = write_dataset(tmp_path / "d", wage_facts=facts, countries=countries(*areas))
    found = {r.industry_id: r for r in studies.wage_convergence(spark, d).collect()}
    x, g = np.array(expected).T
    beta, start = np.polyfit(x, g, 1)
    error = np.sqrt(((g - beta * x - start) ** 2).sum() / 6 / ((x - x.mean()) ** 2).sum())
    assert found[1][2:6] == pytest.approx((8, beta, error, t_two_sided(beta / error, 6)))
    assert found[1].converges == (found[1].p_value < 0.05)
    assert tuple(found[6])[2:] == (3, None, None, None, None) and tuple(found[2])[2:] == (1, None, None, None, None)


def test_shock_recovery_edges(spark, tmp_path):
    def months(area, rates):
        return [(area, year, month, rate) for (year, month), rate in rates.items()]

    rows = months("UP", {(2019, 1): 4, (2019, 7): 5, (2020, 4): 9, (2020, 6): 9, (2020, 9): 5, (2023, 2): 4.5, (2024, 1): 1})
    rows += months("OK", {(2019, 12): 5, (2021, 3): 3}) + months("NO", {(2019, 1): 3, (2022, 12): 4}) + months("X1", {(2020, 1): 3})
    facts = [(i, a, y, m, dec(r), "total", "x", T) for i, (a, y, m, r) in enumerate(rows)]
    d = write_dataset(tmp_path / "d", unemployment_facts=facts, countries=countries("UP", "OK", "NO", "X1"))
    found = {r.country_code: (r.baseline, str(r.peak_month), r.rise, str(r.recovered_month), r.months_to_recover)
             for r in studies.shock_recovery(spark, d).collect()}
    assert found == {"UP": (4.5, "2020-04-01", 4.5, "2023-02-01", 34), "OK": (5.0, "2021-03-01", -2.0, "2021-03-01", 0),
                     "NO": (3.0, "2022-12-01", 1.0, "None", None)}
