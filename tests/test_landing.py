"""Landing-zone jobs against a brute-force decoder written with `json` and loops.

The odd data set holds null and truncated bodies, exact copies of documents,
array and object `value` forms, all three `category.index` forms, failed
bundles, '-' and 'n/a' values and repeated fetches.
"""

import json
import math
import re
from datetime import datetime

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from strata.plans import landing
from strata.sources import versions


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def _rows(path):
    return pq.read_table(path).to_pylist()


def _unique(rows):
    seen, out = set(), []
    for r in rows:
        if r["doc_id"] not in seen:
            seen.add(r["doc_id"])
            out.append(r)
    return out


def _obj(body):
    if body is None:
        return None
    try:
        j = json.loads(body)
    except ValueError:
        return None
    return j if isinstance(j, dict) else None


def _cube_codes(dim):
    cat = dim.get("category") or {}
    idx, labels = cat.get("index"), cat.get("label") or {}
    if idx is None:
        codes = list(labels)
    elif isinstance(idx, list):
        codes = idx
    else:
        codes = sorted(idx, key=idx.get)
    return codes, labels


def _cube_reason(body):
    if body is None:
        return "null_body"
    j = _obj(body)
    if j is None:
        return "invalid_json"
    ids, sizes, dims, value = j.get("id"), j.get("size"), j.get("dimension"), j.get("value")
    if (not isinstance(ids, list) or not isinstance(sizes, list) or not isinstance(dims, dict)
            or value is None or not isinstance(value, (list, dict)) or len(ids) != len(sizes)
            or any(d not in dims for d in ids)):
        return "not_dataset"
    if isinstance(value, list) and len(value) != math.prod(sizes):
        return "size_mismatch"
    return None


def brute_cells(doc):
    """(position, coords, value) of every cell of a usable cube document."""
    if _cube_reason(doc["body"]) is not None:
        return []
    j = json.loads(doc["body"])
    ids, sizes, value = j["id"], j["size"], j["value"]
    dims = [_cube_codes(j["dimension"][d]) for d in ids]
    out = []
    for pos in range(math.prod(sizes)):
        coords = []
        for i, d in enumerate(ids):
            stride = math.prod(sizes[i + 1:])
            k = (pos // stride) % sizes[i]
            codes, labels = dims[i]
            code = codes[k] if k < len(codes) else None
            coords.append((d, code, labels.get(code, code)))
        v = value[pos] if isinstance(value, list) else value.get(str(pos))
        out.append((pos, tuple(coords), None if v is None else float(v)))
    return out


def _cell(coords):
    return ";".join(f"{d}={c}" for d, c, _ in coords)


def test_jsonstat_decode(spark, odd):
    docs = _unique(_rows(f"{odd}/cube_docs.parquet"))
    want = {(d["doc_id"], p, c, v) for d in docs for p, c, v in brute_cells(d)}
    got = {(r.doc_id, r.position, tuple(tuple(x) for x in r.coords), r.value)
           for r in landing.jsonstat_decode(spark, odd).collect()}
    assert len(want) > 1000
    assert got == want


def test_latest_cube_cells_and_revisions(spark, odd):
    docs = _unique(_rows(f"{odd}/cube_docs.parquet"))
    history = {}
    for d in docs:
        for _, coords, v in brute_cells(d):
            key = (d["country_code"], d["table_code"], _cell(coords))
            history.setdefault(key, []).append(((d["fetched_at"], d["doc_id"]), v))
    latest, revisions = set(), set()
    for key, h in history.items():
        h.sort(key=lambda x: x[0])
        (fa, did), v = h[-1]
        latest.add(key + (v, did, fa))
        for (prev_o, pv), (o, v) in zip(h, h[1:]):
            if pv != v:
                revisions.add(key + (o[1], o[0], prev_o[1], pv, v))
    got = {tuple(r) for r in landing.latest_cube_cells(spark, odd).collect()}
    assert got == latest
    got_rev = {tuple(r) for r in landing.cube_revisions(spark, odd).collect()}
    assert got_rev == revisions


def test_cube_dimensions(spark, odd):
    docs = _unique(_rows(f"{odd}/cube_docs.parquet"))
    best, holders = {}, {}
    for d in docs:
        if _cube_reason(d["body"]) is not None:
            continue
        j = json.loads(d["body"])
        for dp, dim in enumerate(j["id"]):
            codes, labels = _cube_codes(j["dimension"][dim])
            for p, code in enumerate(codes):
                key = (d["country_code"], d["table_code"], dim, code)
                holders.setdefault(key, set()).add(d["doc_id"])
                cand = ((d["fetched_at"], d["doc_id"]), (dp, p, labels.get(code, code)))
                if key not in best or cand[0] > best[key][0]:
                    best[key] = cand
    want = {k + best[k][1] + (len(holders[k]),) for k in best}
    got = {tuple(r) for r in landing.cube_dimensions(spark, odd).collect()}
    assert got == want


def test_cube_slice(spark, odd):
    docs = _unique(_rows(f"{odd}/cube_docs.parquet"))
    want = set()
    for d in docs:
        if d["table_code"] != "UNEMP":
            continue
        for _, coords, v in brute_cells(d):
            c = {dim: code for dim, code, _ in coords}
            if c.get("Kjonn") == "0" and c.get("Alder") == "15-74" and c.get("ContentsCode") == "Prosent":
                t = c.get("Tid")
                if t is not None and re.fullmatch(r"\s*[+-]?\d+\s*", t) and int(t) >= 2010:
                    want.add((d["doc_id"], d["country_code"], d["fetched_at"], int(t), v))
    got = {tuple(r) for r in landing.cube_slice(spark, odd).collect()}
    assert want and got == want


def _number(text):
    if text is None:
        return None
    t = text.strip()
    return float(t) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t) else None


def brute_observations(doc):
    j = _obj(doc["body"])
    if j is None:
        return []
    out = []
    for sp, s in enumerate(((j.get("Results") or {}).get("series")) or []):
        for op, o in enumerate(s.get("data") or []):
            y = o.get("year")
            try:
                year = int(y.strip())
            except (AttributeError, ValueError):
                continue
            if 2010 <= year <= 2024:
                out.append((doc["doc_id"], doc["country_code"], doc["fetched_at"], sp, op, s.get("seriesID"), year,
                            o.get("period"), o.get("periodName"), _number(o.get("value"))))
    return out


def test_series_flatten_and_monthly(spark, odd):
    docs = _unique(_rows(f"{odd}/series_docs.parquet"))
    flat = [o for d in docs for o in brute_observations(d)]
    got = sorted(tuple(r) for r in landing.series_flatten(spark, odd).collect())
    assert got == sorted(flat)
    best = {}
    for (did, cc, fa, sp, op, sid, year, period, _, v) in flat:
        m = re.fullmatch(r"M(0[1-9]|1[0-2])", period or "")
        if not m:
            continue
        key = (sid, year, int(m.group(1)))
        order = (fa, did, -sp, -op)
        if key not in best or order > best[key][0]:
            best[key] = (order, (cc, v, did, fa))
    want = {k + v for k, (_, v) in best.items()}
    got_m = {tuple(r) for r in landing.monthly_observations(spark, odd).collect()}
    assert got_m == want


def test_series_audit(spark, odd):
    docs = _unique(_rows(f"{odd}/series_docs.parquet"))
    want = set()
    for d in docs:
        j = _obj(d["body"])
        status = j.get("status") if j else None
        msgs = j.get("message") if j else None
        message = " | ".join(msgs) if msgs else None
        series = ((j or {}).get("Results") or {}).get("series") or []
        ok = status == "REQUEST_SUCCEEDED"
        if not series:
            want.add((d["doc_id"], d["country_code"], status, ok, message, None, None, None, None))
        for sp, s in enumerate(series):
            data = s.get("data") or []
            miss = sum(1 for o in data if _number(o.get("value")) is None)
            want.add((d["doc_id"], d["country_code"], status, ok, message, sp, s.get("seriesID"), len(data), miss))
    got = {tuple(r) for r in landing.series_audit(spark, odd).collect()}
    assert got == want


def test_landing_validation(spark, odd, tmp_path):
    want = set()
    for d in _unique(_rows(f"{odd}/cube_docs.parquet")):
        r = _cube_reason(d["body"])
        if r:
            want.add(("cube_docs", d["doc_id"], d["country_code"], r))
    for d in _unique(_rows(f"{odd}/series_docs.parquet")):
        j = _obj(d["body"])
        r = ("null_body" if d["body"] is None else "invalid_json" if j is None
             else None if j.get("status") == "REQUEST_SUCCEEDED" else "failed_status")
        if r:
            want.add(("series_docs", d["doc_id"], d["country_code"], r))
    got = {tuple(r) for r in landing.landing_validation(spark, odd, str(tmp_path / "q")).collect()}
    assert want and got == want


def test_series_route_writes_one_folder_per_measure(spark, odd, tmp_path):
    out = tmp_path / "routed"
    rows = landing.series_route(spark, odd, str(out)).collect()
    measures = {r.measure for r in rows}
    first = Path(versions.current(spark, str(out), "series_route").removeprefix("file:"))
    assert measures and {p.name for p in first.iterdir() if p.name.startswith("measure=")} == {f"measure={m}" for m in measures}
    again = landing.series_route(spark, odd, str(out)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    assert versions.current(spark, str(out), "series_route").removeprefix("file:") != str(first) and first.exists()
    catalog = {r["series_id"]: r for r in _rows(f"{odd}/series_catalog.parquet")}
    assert all(r.series_id in catalog and catalog[r.series_id]["measure"] == r.measure for r in rows)


def test_timestamps_are_naive(spark, odd):
    r = landing.latest_cube_cells(spark, odd).first()
    assert isinstance(r.fetched_at, datetime) and r.fetched_at.tzinfo is None


def test_series_gaps(spark, odd):
    docs = _unique(_rows(f"{odd}/series_docs.parquet"))
    catalog = {r["series_id"]: r for r in _rows(f"{odd}/series_catalog.parquet")}
    have = {}
    for (_, _, _, _, _, sid, year, period, _, _) in [o for d in docs for o in brute_observations(d)]:
        m = re.fullmatch(r"M(0[1-9]|1[0-2])", period or "")
        if m and sid in catalog:
            have.setdefault(sid, set()).add(year * 12 + int(m.group(1)) - 1)
    got = {r.series_id: r for r in landing.series_gaps(spark, odd).collect()}
    assert set(got) == set(have)
    for sid, months in have.items():
        lo, hi = min(months), max(months)
        text = [f"{x // 12:04d}-{x % 12 + 1:02d}" for x in range(lo, hi + 1) if x not in months]
        r = got[sid]
        assert (r.n_months, r.missing_months, r.country_code) == (len(months), text, catalog[sid]["country_code"])
        assert r.first_month == f"{lo // 12:04d}-{lo % 12 + 1:02d}"


def test_revision_summary(spark, odd):
    rev = landing.cube_revisions(spark, odd).collect()
    want = {}
    for r in rev:
        k = (r.country_code, r.table_code, r.doc_id, r.fetched_at)
        n, nulls, diffs = want.get(k, (0, 0, []))
        numeric = r.value is not None and r.prev_value is not None
        want[k] = (n + 1, nulls + (not numeric), diffs + ([abs(r.value - r.prev_value)] if numeric else []))
    got = {(r.country_code, r.table_code, r.doc_id, r.fetched_at): r for r in landing.revision_summary(spark, odd).collect()}
    assert set(got) == set(want) and want
    for k, (n, nulls, diffs) in want.items():
        assert (got[k].n_revised, got[k].n_null_changes) == (n, nulls)
        assert got[k].mean_abs_change == (pytest.approx(sum(diffs) / len(diffs)) if diffs else None)
