import math
import os
from pathlib import Path

import pytest

from strata.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(8, **{"spark.driver.memory": "6g"})  # a test reads one very large document
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


def duck_result(data_dir, sql):
    import duckdb

    con = duckdb.connect()
    for p in Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "as_tuple") and not isinstance(v, float):
        return float(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, cols_rows, keys=None, tol=1e-6):
    """Compare a Spark result with (columns, rows) from another engine, by key."""
    ocols, orows = cols_rows
    scols = spark_df.columns
    assert scols == ocols, (scols, ocols)
    srows = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    orows = [tuple(_norm(x) for x in r) for r in orows]
    assert len(srows) == len(orows), (len(srows), len(orows))
    idx = [scols.index(k) for k in (keys or scols)]

    def sk(r):
        # the key columns first, then the whole row, so ties in the key cannot reorder rows
        return repr(tuple(r[i] for i in idx)) + "|" + repr(r)

    srows.sort(key=sk)
    orows.sort(key=sk)
    bad = []
    for a, b in zip(srows, orows):
        if not all(_close(x, y, tol) for x, y in zip(a, b)):
            bad.append((a, b))
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
