"""Session helpers: a tuned SparkSession builder and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter at any scale: adaptive execution re-plans joins and coalesces
# small shuffle partitions at run time, and splits skewed join partitions (one market
# can hold a large share of all KPI rows).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows handed to Python workers carry whole workbook files; keep Arrow batches small
    # so a task holds a few files in memory, not thousands.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    # Streaming state (current values, seen rows) lives in RocksDB on executor disk, so
    # state larger than memory does not evict or fail the query.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    # Checkpoints written to cut lineage (sorted ids, deep hierarchies) are removed by
    # Spark once the DataFrames using them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.showConsoleProgress": "false",
}


# Bytes of rows that Spark gathers before it hands them to a Python worker.
BATCH_BYTES = 8 * 1024 * 1024
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(master: str | None = None, app_name: str = "ledgerkit",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage that survives executor loss. Only
    when it is unset (a local run) is a fresh private folder created and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="ledgerkit-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def bound_batches(spark: SparkSession) -> None:
    """Limit the batches that reach Python workers by their bytes, as Spark alone counts their rows:
    thousands of whole files could come at once. The limit stays in the session; one that the
    session already has is kept."""
    if not spark.conf.get(BATCH_LIMIT, None):
        spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A path under the checkpoint root for tables, sinks and stream checkpoints."""
    root = checkpoint_root(spark).rstrip("/")
    leaf = "/".join(parts) if parts else "work"
    if unique:
        leaf = f"{leaf}-{uuid.uuid4().hex[:12]}"
    return f"{root}/ledgerkit/{leaf}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can address a local folder."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)
