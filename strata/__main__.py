"""Command line: run the batch jobs of one data set.

    python -m strata [--local] refresh DATA_DIR OUT_DIR      # landings -> three panels
    python -m strata [--local] load DATA_DIR OUT_DIR         # panels -> merged star schema
    python -m strata [--local] refresh-and-load DATA_DIR OUT_DIR
    python -m strata [--local] query NAME DATA_DIR [OUT_PATH]  # any named query

The session comes from the `spark-submit` settings; `--local` starts a local
session on all cores instead.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from strata.plans import adhoc, analytics, dashboard, landing, panels, profiling, statistics, studies, vintages, warehouse
from strata.session import local_session
from strata.streaming import ingest

MODULES = (analytics, dashboard, statistics, studies, vintages, profiling, landing, panels, warehouse, adhoc, ingest)


def _session(local: bool) -> SparkSession:
    return local_session() if local else SparkSession.builder.appName("strata").getOrCreate()


def _query(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="strata", description="Labour-panel Spark jobs")
    p.add_argument("--local", action="store_true", help="start a local session on all cores")
    sub = p.add_subparsers(dest="cmd", required=True)
    for cmd in ("refresh", "load", "refresh-and-load"):
        s = sub.add_parser(cmd)
        s.add_argument("data_dir")
        s.add_argument("out_dir")
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("data_dir")
    q.add_argument("out_path", nargs="?")
    args = p.parse_args(argv)
    spark = _session(args.local)
    if args.cmd == "refresh":
        panels.panel_refresh(spark, args.data_dir, args.out_dir).show(truncate=False)
    elif args.cmd == "load":
        warehouse.star_load(spark, args.data_dir, args.out_dir).show(truncate=False)
    elif args.cmd == "refresh-and-load":
        warehouse.refresh_and_load(spark, args.data_dir, args.out_dir).show(truncate=False)
    else:
        df = _query(args.name)(spark, args.data_dir)
        if args.out_path:
            df.write.parquet(args.out_path)
        else:
            df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
