"""Session settings and the shared folder that jobs write into.

Jobs that write (panels, routed series, quarantines, merged facts, stream
state) put their output under the cluster's shared checkpoint folder,
`spark.checkpoint.dir`, unless the caller names an output folder. Each run
takes its own fresh subfolder, so concurrent runs never touch each other.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_conf(total_cores: int, executor_memory_gb: int = 32) -> dict[str, str]:
    """Settings for large inputs on a cluster with `total_cores` task slots.

    Shuffle partitions start at several per core and adaptive execution
    coalesces them to ~256 MB each, so no reducer holds more than its memory
    allows; skewed joins are split at run time; input splits are 256 MB;
    streaming state lives in RocksDB, off the JVM heap. The broadcast
    threshold is Spark's own size check for lookups that grow with the data.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(200, total_cores * 4)),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024 if executor_memory_gb >= 16 else 16 * 1024 * 1024),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
    }


def local_session(cores: int | str = "*", app: str = "strata", **conf: str) -> SparkSession:
    """A local session with settings sized for a laptop or a test run."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in {**LOCAL_DEFAULTS, **conf}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a local master with no setting, a private temporary folder is created
    and registered as the checkpoint folder (the test setup). On a cluster the
    setting is required, since a machine-local folder is not shared.
    """
    conf = spark.sparkContext.getConf()
    d = spark.sparkContext.getCheckpointDir() or conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            d = None
    if d:
        return d.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="strata-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def in_parallel(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark actions from separate threads so the scheduler
    can overlap their jobs; returns each task's result, re-raising the first
    failure after all tasks have finished."""
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        results, error = {}, None
        for name, fut in futures.items():
            try:
                results[name] = fut.result()
            except Exception as e:
                error = error or e
    if error is not None:
        raise error
    return results


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named output folder for one run of `job`."""
    base = shared_dir(spark)
    return f"{base}/{job}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """Strip a file: scheme for the few local-filesystem checks."""
    return uri[len("file:"):] if uri.startswith("file:") else uri


def exists(path: str) -> bool:
    return os.path.exists(local_path(path))
