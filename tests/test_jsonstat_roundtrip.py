"""Round trip: cells encoded as JSON-stat 2.0 decode back to exactly themselves.

The cubes are generated here (made up for the test) with random dimension
counts and sizes, every form of category index, array or sparse-object
values, missing labels and null values.
"""

import itertools
import json
import random
from datetime import datetime

from strata.sources.jsonstat import decode_cells, parse_cubes


def random_cube(rng, doc_id):
    n_dims = rng.randint(1, 4)
    dims = []
    for d in range(n_dims):
        size = 1 if rng.random() < 0.2 else rng.randint(1, 5)
        codes = [f"c{d}_{k}" if rng.random() < 0.8 else f"{2000 + k}" for k in range(size)]
        codes = list(dict.fromkeys(codes))
        labels = {c: f"Label {c}, \"quoted\"" for c in codes if rng.random() < 0.7}
        form = "none" if len(codes) == 1 and rng.random() < 0.5 else rng.choice(["object", "array"])
        if form == "none":
            labels = {codes[0]: labels.get(codes[0], codes[0])}
        dims.append((f"D{d}", codes, labels, form))
    cells = list(itertools.product(*[range(len(c)) for _, c, _, _ in dims]))
    values = [None if rng.random() < 0.15 else round(rng.uniform(-1e6, 1e6), 3) for _ in cells]
    as_object = rng.random() < 0.4
    dimension = {}
    for name, codes, labels, form in dims:
        cat = {"label": labels} if labels else {}
        if form == "object":
            order = list(range(len(codes)))
            rng.shuffle(order)
            cat["index"] = {codes[i]: i for i in order}
        elif form == "array":
            cat["index"] = codes
        dimension[name] = {"label": name.lower(), "category": cat}
    body = {"version": "2.0", "class": "dataset", "id": [d[0] for d in dims], "size": [len(d[1]) for d in dims],
            "dimension": dimension,
            "value": {str(i): v for i, v in enumerate(values) if v is not None} if as_object else values}
    expected = set()
    for pos, (combo, v) in enumerate(zip(cells, values)):
        coords = tuple((name, codes[k], labels.get(codes[k], codes[k])) for (name, codes, labels, _), k in zip(dims, combo))
        expected.add((doc_id, pos, coords, v))
    return json.dumps(body), expected


def test_cubes_round_trip(spark):
    rng = random.Random(20270110)
    rows, expected = [], set()
    for doc_id in range(1, 61):
        body, cells = random_cube(rng, doc_id)
        rows.append((doc_id, "XX", "T", datetime(2025, 1, 1), body))
        expected |= cells
    docs = spark.createDataFrame(rows, "doc_id BIGINT, country_code STRING, table_code STRING, fetched_at TIMESTAMP_NTZ, body STRING")
    got = {(r.doc_id, r.position, tuple(tuple(c) for c in r.coords), r.value)
           for r in decode_cells(parse_cubes(docs)).collect()}
    assert got == expected
