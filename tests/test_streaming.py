"""Streaming ingestion: split landings, a stop and restart, a redelivery and a
late landing of an old fetch all end in the batch result, row for row."""

import pyarrow.parquet as pq
import pytest

from strata.plans import landing
from strata.sources import versions
from strata.streaming import ingest


def _stage(src, folder, parts, name):
    """Land the rows of `src` as `parts` files in landed_at order."""
    t = pq.read_table(src).sort_by("landed_at")
    n = t.num_rows
    folder.mkdir(parents=True, exist_ok=True)
    cuts = [round(i * n / parts) for i in range(parts + 1)]
    return [(folder, t.slice(a, b - a), f"{name}-{i:03d}.parquet") for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def _land(items):
    for folder, table, fname in items:
        pq.write_table(table, folder / fname)


@pytest.mark.parametrize("kind", ["series", "cube"])
def test_stream_matches_batch_after_restart(spark, data_root, tmp_path, kind):
    odd = f"{data_root}/odd"
    table = "series_docs" if kind == "series" else "cube_docs"
    run = ingest.ingest_series if kind == "series" else ingest.ingest_cubes
    batch = landing.monthly_observations(spark, odd) if kind == "series" else landing.latest_cube_cells(spark, odd)
    landing_dir, state = tmp_path / "landing", str(tmp_path / "state")
    files = _stage(f"{odd}/{table}.parquet", landing_dir, 4, table)
    # Newest landings first, so later files bring older fetches (late landings).
    _land(files[2:])
    first = run(spark, str(landing_dir), state, files_per_batch=1)
    assert first is not None
    _land(files[:2])
    _land([(landing_dir, files[3][1], f"{table}-redelivered.parquet")])
    final = run(spark, str(landing_dir), state, files_per_batch=1)
    assert final.exceptAll(batch).count() == 0 and batch.exceptAll(final).count() == 0
    q = sorted((r.doc_id, r.country_code, r.reason) for r in spark.read.parquet(f"{state}/quarantine").collect())
    v = landing.landing_validation(spark, odd, str(tmp_path / "validation")).where(f"source_table = '{table}'")
    assert q == sorted((r.doc_id, r.country_code, r.reason) for r in v.collect())


def test_only_a_missing_log_means_no_table(spark, tmp_path):
    assert versions.current(spark, str(tmp_path), "x") is None
    (tmp_path / versions.LOG).mkdir()
    (tmp_path / versions.LOG / "part-0.parquet").write_bytes(b"made up, not Parquet")
    with pytest.raises(Exception):
        ingest.VersionedTable(spark, str(tmp_path), ["k"], ["k"]).read()


@pytest.mark.parametrize("kind", ["series", "cube"])
def test_streams_read_tables_that_are_folders(spark, data_root, tmp_path, kind):
    odd, table = f"{data_root}/odd", f"{kind}_docs"
    spark.read.parquet(f"{odd}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    (tmp_path / "other.parquet").write_bytes(b"made up, not Parquet")
    run, batch = ((ingest.series_stream_ingest, landing.monthly_observations) if kind == "series"
                  else (ingest.cube_stream_ingest, landing.latest_cube_cells))
    found, want = run(spark, str(tmp_path), str(tmp_path / "state")), batch(spark, odd)
    assert want.count() > 0 and found.exceptAll(want).count() == 0 and want.exceptAll(found).count() == 0
