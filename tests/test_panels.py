"""Harmonised panels, warehouse load and CSV export on a hand-built data set.

All documents and figures below are made up for these tests.
"""

import json
from datetime import datetime

import pytest

from pathlib import Path

from minidata import countries, dec, write_dataset
from strata.plans import panels
from strata.plans.landing import current_months, unusable
from strata.sources.tables import read_table
from strata.sources import versions

F1, F2 = datetime(2025, 1, 10), datetime(2025, 3, 10)


def cube(dims, values, value_as_object=False):
    """A JSON-stat 2.0 document; `dims` is [(id, [(code, label), ...], index_form)]."""
    dimension = {}
    for did, cats, form in dims:
        labels = {c: lbl for c, lbl in cats if lbl is not None}
        cat = {"label": labels}
        if form == "object":
            cat["index"] = {c: i for i, (c, _) in enumerate(cats)}
        elif form == "array":
            cat["index"] = [c for c, _ in cats]
        dimension[did] = {"label": did.lower(), "category": cat}
    value = {str(i): v for i, v in enumerate(values) if v is not None} if value_as_object else values
    return json.dumps({"version": "2.0", "class": "dataset", "id": [d[0] for d in dims],
                       "size": [len(d[1]) for d in dims], "dimension": dimension, "value": value})


NACE = ("NACE", [("tot_all", "All industries"), ("sec_ic", "Software and telecom"),
                 ("sec_xx", "Fishing, and \"other\" work"), ("sec_ts", " Transport and storage ")], "object")
YEARS = ("Tid", [("2014", "2014"), ("2015", "2015")], "array")


def wage_doc(bill_2015_ic):
    contents = ("ContentsCode", [("Lonn", "Wages (million)"), ("Sysselsatte", "Employed persons (1000)")], "object")
    # row-major over NACE x ContentsCode x Tid
    values = [900000, 1000000, 2500, 2555.3,      # tot_all: bill 2014/15, persons 2014/15
              40000, bill_2015_ic, 80.0, 85.8,     # sec_ic
              None, 1200, None, 3.0,               # sec_xx
              7000, 7100, 20.0, 21.0]              # sec_ts
    return cube([NACE, contents, YEARS], values)


def empl_doc():
    contents = ("ContentsCode", [("Sysselsatte", "Persons in work (1000 persons)")], None)
    return cube([NACE, contents, YEARS], [2500, 2555.3, 80.0, 85.8, 128.2, None, 20.0, 21.0], value_as_object=True)


def unemp_doc():
    dims = [("Kjonn", [("0", "Both sexes")], "array"), ("Alder", [("15-74", "15-74 years"), ("15-24", None)], "object"),
            ("ContentsCode", [("Prosent", "Percent")], None), ("Tid", [("2009", None), ("2015", None)], "array")]
    return cube(dims, [3.0, 3.5, 9.0, 9.5])


def bundle(series):
    def data(vals):
        return [{"year": str(y), "period": p, "periodName": p, "value": v} for y, p, v in vals]

    return json.dumps({"status": "REQUEST_SUCCEEDED", "message": [],
                       "Results": {"series": [{"seriesID": sid, "data": data(v)} for sid, v in series]}})


@pytest.fixture(scope="module")
def mini(tmp_path_factory):
    cube_docs = [
        (1, "NO", "WAGE", F1, F1, wage_doc(99999)),          # older fetch, revised later
        (2, "NO", "WAGE", F2, F2, wage_doc(44566)),
        (2, "NO", "WAGE", F2, datetime(2025, 4, 1), wage_doc(44566)),   # exact copy landed late
        (3, "NO", "EMPL", F2, F2, empl_doc()),
        (4, "NO", "UNEMP", F2, F2, unemp_doc()),
        (5, "NO", "WAGE", F2, F2, '{"id": ["NACE"'),          # truncated body
    ]
    series_docs = [(10, "HV", F2, F2, bundle([
        ("CEW1", [(2023, "M01", "36.94"), (2023, "M02", "36.94"), (2023, "M13", "50"), (2023, "M03", "-")]),
        ("CEE1", [(2023, "M01", "20.0"), (2023, "M02", "22.0")]),
        ("LUR1", [(2023, "M01", "4.0"), (2023, "M02", " 5.0 ")]),
    ]))]
    catalog = [("CEW1", "HV", "tech_hourly_wage", "IUD per hour"), ("CEE1", "HV", "tech_employment", "thousands"),
               ("LUR1", "HV", "unemployment_rate", "percent")]
    cty = [("NO", "Norway-like", "NKR", dec(9.73, 4), "STAT-NO")] + countries("HV")
    ppp = [("NO", 2015, 9.73), ("NO", 2015, 9.73)]            # repeated exactly
    wf = [("HV", 2023, 500.0)]
    return write_dataset(tmp_path_factory.mktemp("mini"), cube_docs=cube_docs, series_docs=series_docs,
                         series_catalog=catalog, countries=cty, ppp_factors=ppp, workforce=wf)


def by_key(rows, *keys):
    return {tuple(getattr(r, k) for k in keys): r for r in rows}


def test_per_capita_and_ppp(spark, mini):
    pc = by_key(panels.per_capita_wage(spark, mini).collect(), "industry_code", "year")
    r = pc[("sec_ic", 2015)]
    assert (r.wage_bill, r.persons, r.industry_label) == (44566.0, 85.8, "Software and telecom")
    assert r.wage_annual_local == pytest.approx(44566 / 85.8 * 1000)
    assert ("sec_xx", 2014) not in pc and pc[("sec_xx", 2015)].wage_annual_local == pytest.approx(400000)
    pp = by_key(panels.ppp_convert(spark, mini).collect(), "industry_code", "year")
    assert (pp[("sec_ic", 2015)].wage_local, pp[("sec_ic", 2015)].wage_annual_usd_ppp) == (519417.0, 53383.0)
    assert pp[("sec_ic", 2014)].factor == 10.5 and pp[("sec_ic", 2015)].factor == 9.73


def test_share_of_total_and_truncation(spark, mini):
    s = by_key(panels.share_of_total(spark, mini).collect(), "industry_code", "year")
    assert s[("sec_ic", 2015)].employment_pct == 3.36 and s[("tot_all", 2015)].employment_pct == 100.0
    assert s[("sec_xx", 2015)].employment_pct is None
    e = by_key(panels.employment_panel(spark, mini).collect(), "country_code", "industry_code", "year")
    assert e[("NO", "sec_xx", 2014)].employment_count == 128199.0
    assert e[("NO", "sec_ic", 2015)].industry == "Technology"
    assert e[("NO", "sec_xx", 2014)].industry == 'Fishing, and "other" work'
    hv = e[("HV", "510", 2023)]
    assert hv.employment_count == pytest.approx(21000.0) and hv.employment_pct == 4.2


def test_wage_panel_branches(spark, mini):
    w = by_key(panels.wage_panel(spark, mini).collect(), "country_code", "industry_code", "year")
    hv = w[("HV", "510", 2023)]
    assert (hv.wage_local, hv.wage_local_currency, hv.wage_annual_usd_ppp, hv.industry) == (
        36.94, "IUD_hourly", 76835.0, "Technology")
    no = w[("NO", "sec_ic", 2015)]
    assert no.wage_local_currency == "NKR_annual" and no.wage_annual_usd_ppp == 53383.0


def test_rates_and_unemployment_panel(spark, mini):
    a = panels.clean_annual_rate(spark, mini).collect()
    assert [(r.country_code, r.year, r.unemployment_rate) for r in a] == [("NO", 2015, 3.5)]
    m = panels.clean_monthly_rate(spark, mini).collect()
    assert [(r.country_code, r.year, r.unemployment_rate) for r in m] == [("HV", 2023, 4.5)]
    p = panels.unemployment_panel(spark, mini).collect()
    assert sorted((r.country_code, r.source) for r in p) == [("HV", "series"), ("NO", "cube")]


def test_landed_documents_are_spread_like_any_shuffle(spark, mini):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        assert read_table(spark, mini, "cube_docs").rdd.getNumPartitions() == 20
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_rates_leave_out_other_cells_before_the_latest_is_sought(spark, mini):
    land = panels.Landing(spark, mini)
    kept = land.cells("UNEMP", {"Kjonn": "0", "Alder": "15-74"}).collect()
    assert kept and all(r.codes["Kjonn"] == "0" and r.codes["Alder"] == "15-74" for r in kept)
    assert len(kept) < land.cells("UNEMP").count()


def test_no_filter_parses_bodies_for_the_quarantine(spark, mini, capsys):
    unusable("cube_docs", read_table(spark, mini, "cube_docs")).explain()
    plan = capsys.readouterr().out.splitlines()
    assert any("from_json" in line for line in plan)
    assert not any("Filter" in line and "from_json" in line for line in plan)


def test_months_leave_out_other_series_before_the_latest_is_sought(spark, mini):
    months = panels.Landing(spark, mini).months("unemployment_rate")
    plan = months._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Aggregate [series_id") < plan.index("LeftSemi")
    every = current_months(panels.Landing(spark, mini).series_docs).join(months.select("series_id").distinct(), "series_id")
    columns = ["series_id", "year", "month", "value", "doc_id", "fetched_at"]
    assert months.count() and sorted(months.select(columns).collect()) == sorted(every.select(columns).collect())


def test_labels_and_pivot(spark, mini):
    h = by_key(panels.harmonise_labels(spark, mini).collect(), "label")
    assert h[("Software and telecom",)].mapped and h[("Software and telecom",)].common_name == "Technology"
    u = h[('Fishing, and "other" work',)]
    assert not u.mapped and u.common_name == u.label and u.n_areas == 1
    pv = by_key(panels.pivot_measures(spark, mini).collect(), "industry_code", "year")
    # both fetches count: mean of 99999 and 44566
    assert pv[("sec_ic", 2015)].lonn == pytest.approx((99999 + 44566) / 2)
    assert ("sec_xx", 2014) not in pv


def test_csv_round_trip(spark, mini, tmp_path):
    out = str(tmp_path / "csv")
    back = panels.panel_export_csv(spark, mini, out_dir=out)
    want = panels.employment_panel(spark, mini)
    assert back.schema == spark.createDataFrame([], panels.PANEL_SCHEMAS["employment"]).schema
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert " Transport and storage " in {r.industry for r in back.collect()}
    again = panels.panel_export_csv(spark, mini, out_dir=out)
    assert again.count() == want.count()


def test_reruns_publish_new_versions_without_deleting(spark, mini, tmp_path):
    out = str(tmp_path / "refresh")
    first = {r.panel: r for r in panels.panel_refresh(spark, mini, out).collect()}
    v1 = versions.current(spark, out, "wage")
    second = {r.panel: r for r in panels.panel_refresh(spark, mini, out).collect()}
    v2 = versions.current(spark, out, "wage")
    assert v1 != v2 and Path(v1.removeprefix("file:")).exists()
    assert {k: (r.written, r.n_rows) for k, r in first.items()} == {k: (r.written, r.n_rows) for k, r in second.items()}
    a, b = spark.read.parquet(v1), spark.read.parquet(v2)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
