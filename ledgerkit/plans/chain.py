"""Run a chain of jobs in order, materialising each result and stopping at the first
failure; the run log records every step (later steps as SKIPPED)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = ("step_no int, step string, status string, rows bigint, started_at timestamp_ntz, "
              "ended_at timestamp_ntz, output string, detail string")


class StepFailed(RuntimeError):
    """A step's own check failed (a closed gate, failing data checks)."""


Step = tuple[str, Callable[[], DataFrame | None]]


def run_chain(spark: SparkSession, steps: Sequence[Step], run_root: str) -> DataFrame:
    """Run ``steps`` in order. A step returns a DataFrame, which is written under
    ``run_root`` and counted from the written files, or None; raising stops the
    chain. Returns the run log (one small row per step)."""
    log = []
    stopped = False
    for i, (name, fn) in enumerate(steps, start=1):
        if stopped:
            log.append((i, name, "SKIPPED", None, None, None, None, None))
            continue
        start = dt.datetime.now()
        rows, path, detail, status = None, None, None, "OK"
        try:
            result = fn()
            if result is not None:
                path = f"{run_root.rstrip('/')}/{i:02d}_{name}"
                result.write.mode("errorifexists").parquet(path)
                rows = spark.read.parquet(path).count()
        except Exception as exc:
            status, detail, stopped = "FAILED", f"{type(exc).__name__}: {exc}", True
        log.append((i, name, status, rows, start, dt.datetime.now(), path, detail))
    return spark.createDataFrame(log, LOG_SCHEMA)
