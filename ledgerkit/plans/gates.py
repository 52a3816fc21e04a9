"""Refresh gates: may a downstream refresh start? The latest finished job must be its
upstream, the upstream must be enabled, and the category's last log line an end."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: Column, times: Sequence[dt.datetime]) -> Column:
    """The earliest of the check ``times`` that sees ``ts``; null after the last one."""
    checks = F.array(*[F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in times])
    return F.array_min(F.filter(checks, lambda t: t >= ts))


def latest_as_of(rows: DataFrame, part: Sequence[str], time_col: str, tie: str, payload: Sequence[str],
                 spine: DataFrame, times: Sequence[dt.datetime]) -> DataFrame:
    """As-of lookup at check ``times``: per row of ``spine`` (``part`` columns
    and ``check_time``),
    the payload of the row with the greatest ``(time_col, tie)`` not after it.

    Rows are bucketed to the first check time that can see them and reduced per bucket
    with a partially aggregated ``max``; a running maximum over the few buckets then
    carries the latest row forward. No row is compared with every check time, and rows after
    the last one are left out."""
    key = F.struct(F.col(time_col).alias("t"), F.col(tie).alias("k"), *[F.col(p) for p in payload])
    per_bucket = (rows.withColumn("_b", _bucket(F.col(time_col).cast("timestamp_ntz"), times))
                  .filter(F.col("_b").isNotNull()).groupBy(*part, "_b").agg(F.max(key).alias("_m")))
    probes = spine.select(*part, F.col("check_time").alias("_b"), F.lit(None).cast(per_bucket.schema["_m"].dataType).alias("_m"),
                        F.lit(True).alias("_probe"))
    both = per_bucket.withColumn("_probe", F.lit(False)).unionByName(probes)
    w = (Window.partitionBy(*part).orderBy("_b", "_probe")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = both.withColumn("_best", F.max("_m").over(w)).filter("_probe")
    return carried.select(*part, F.col("_b").alias("check_time"), *[F.col(f"_best.{p}").alias(p) for p in payload])


def gate_decisions(runs: DataFrame, gates: Mapping[str, tuple[str, str]], flags: Mapping[str, int],
                   times: Sequence[dt.datetime]) -> DataFrame:
    """One row per gate and check time: ``fire`` is true only when the latest finished
    run (greatest end time, then run id) is the gate's upstream, the upstream's flag is
    1, and the category's latest-started log line contains ``end`` in any case. Missing
    rows mean false."""
    spark = runs.sparkSession
    tdf = spark.createDataFrame([(t,) for t in times], "check_time timestamp_ntz")
    finished = latest_as_of(runs, [], "ended_at", "run_id", ["process_name"], tdf, times)
    cats = sorted({c for _, c in gates.values()})
    cat_times = spark.createDataFrame([(c, t) for c in cats for t in times],
                                      "category string, check_time timestamp_ntz")
    logs = latest_as_of(runs.filter(F.col("category").isin(cats)), ["category"], "started_at", "run_id",
                        ["log_text"], cat_times, times)
    spec = spark.createDataFrame(
        [(g, up, cat, int(flags.get(up, 1)), t) for g, (up, cat) in gates.items() for t in times],
        "gate string, upstream string, category string, enabled int, check_time timestamp_ntz")
    # ``finished`` holds one row per check time of the given list.
    j = (spec.join(F.broadcast(finished), "check_time", "left")
         .join(logs, ["category", "check_time"], "left"))
    fire = ((F.col("process_name") == F.col("upstream")) & (F.col("enabled") == 1)
            & F.lower("log_text").contains("end"))
    return j.select("gate", "check_time", "upstream", F.coalesce(fire, F.lit(False)).alias("fire"))
