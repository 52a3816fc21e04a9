"""Month-end close: gate check, staging load, data checks, plan refresh, deck load,
traffic lights and the pivot view, in order, stopping at the first failure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.jobs import loads, plan, quality, reporting, runs
from ledgerkit.plans.chain import StepFailed, run_chain
from ledgerkit.plans.gates import gate_decisions
from ledgerkit.session import work_path
from ledgerkit.sources.tables import read_table

# The close runs after the reporting month: its gate is checked at the next month start.
CLOSE_CHECK_TIME = dt.datetime(2025, 10, 1)
CLOSE_GATE = "REFRESH_DECK"


def gate_step(spark: SparkSession, base_dir: str, check_time: dt.datetime) -> DataFrame:
    up, cat = runs.GATES[CLOSE_GATE]
    flags = {up: 0 if up in runs.DISABLED else 1}
    dec = gate_decisions(read_table(spark, base_dir, "job_runs"), {CLOSE_GATE: (up, cat)}, flags, [check_time])
    if not dec.filter(F.col("fire")).limit(1).count():
        raise StepFailed(f"gate {CLOSE_GATE} closed at {check_time:%Y-%m-%d %H:%M}")
    return dec


def checks_step(spark: SparkSession, base_dir: str) -> DataFrame:
    summary = quality.data_quality_summary(spark, base_dir)
    failing = summary.filter(F.col("rows") > 0).collect()
    if failing:
        raise StepFailed("data checks failed: " + ", ".join(f"{r.check}={r.rows}" for r in failing))
    return summary


def month_end_chain(spark: SparkSession, base_dir: str, check_time: dt.datetime, run_root: str) -> DataFrame:
    """Run the month-end steps in order with the gate checked at ``check_time``; each
    step's result is written under ``run_root``. Returns the run log."""
    steps = [
        ("gate_check", lambda: gate_step(spark, base_dir, check_time)),
        ("staging_load", lambda: loads.source_staging_load(spark, base_dir)),
        ("data_checks", lambda: checks_step(spark, base_dir)),
        ("plan_refresh", lambda: plan.plan_refresh_load(spark, base_dir)),
        ("deck_load", lambda: reporting.growth_deck_load(spark, base_dir)),
        ("traffic_lights", lambda: reporting.traffic_light_scoring(spark, base_dir)),
        ("pivot_view", lambda: reporting.kpi_pivot_report(spark, base_dir)),
    ]
    return run_chain(spark, steps, run_root)


def month_end_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run log of the month-end chain (one row per step) for the reporting month."""
    return month_end_chain(spark, base_dir, CLOSE_CHECK_TIME, work_path(spark, "month_end_close"))
