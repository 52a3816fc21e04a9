"""Job-log jobs: run durations, latest runs, closing open runs, refresh gates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.periods import ntz
from ledgerkit.functions.text import elapsed_hms, elapsed_seconds
from ledgerkit.operators.merge import update_where
from ledgerkit.operators.temporal import latest_per_key
from ledgerkit.plans.runlog import publish_messages, run_messages
from ledgerkit.session import work_path
from ledgerkit.sources.tables import read_table

OPEN_RUN_CUTOFF = dt.datetime(2025, 12, 31)


def run_duration_hms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elapsed whole seconds and ``H:MM:SS`` of every finished run."""
    runs = read_table(spark, base_dir, "job_runs").filter(F.col("ended_at").isNotNull())
    secs = elapsed_seconds("started_at", "ended_at")
    return runs.select("run_id", secs.alias("seconds"), elapsed_hms(secs).alias("elapsed"))


def latest_run_per_process(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest run of each process by start time, ties by the highest run id."""
    runs = read_table(spark, base_dir, "job_runs")
    cols = ["process_name", "run_id", "started_at", "ended_at", "log_text"]
    return latest_per_key(runs.select(*cols), ["process_name"], ["started_at", "run_id"])


def update_where_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close runs left open before the cutoff: end = start + 24 h, text 'timeout'."""
    runs = read_table(spark, base_dir, "job_runs")
    cond = F.col("ended_at").isNull() & (F.col("started_at") < ntz(OPEN_RUN_CUTOFF))
    return update_where(runs, cond, {
        "ended_at": F.col("started_at") + F.expr("INTERVAL 24 HOURS"),
        "log_text": F.lit("timeout"),
    })


def run_log_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log table with one message for every finished run."""
    location = work_path(spark, "run_messages")
    table = location.rsplit("/", 1)[-1].replace("-", "_")
    return publish_messages(run_messages(read_table(spark, base_dir, "job_runs")), table, location)


RUN_DURATION_HMS_SQL = """
SELECT run_id, s AS seconds,
  CAST(s // 3600 AS VARCHAR) || ':' || lpad(CAST((s % 3600) // 60 AS VARCHAR), 2, '0') || ':'
  || lpad(CAST(s % 60 AS VARCHAR), 2, '0') AS elapsed
FROM (SELECT run_id, CAST(epoch(date_trunc('second', ended_at)) - epoch(date_trunc('second', started_at)) AS BIGINT) AS s
      FROM job_runs WHERE ended_at IS NOT NULL)"""

LATEST_RUN_PER_PROCESS_SQL = """
SELECT process_name, run_id, started_at, ended_at, log_text FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY process_name ORDER BY started_at DESC, run_id DESC) AS rn
  FROM job_runs) WHERE rn = 1"""

UPDATE_WHERE_FLAG_SQL = """
SELECT run_id, process_name, category,
  CASE WHEN c THEN 'timeout' ELSE log_text END AS log_text, started_at,
  CASE WHEN c THEN started_at + INTERVAL 24 HOUR ELSE ended_at END AS ended_at, rows_loaded
FROM (SELECT *, COALESCE(ended_at IS NULL AND started_at < TIMESTAMP '2025-12-31 00:00:00', FALSE) AS c FROM job_runs)"""


# Refresh gates: downstream process -> (upstream process, log category).
GATES = {"REFRESH_DECK": ("LOAD_ACTUALS", "ACT"), "SCORE_LIGHTS": ("REFRESH_DECK", "DECK"),
         "SYNC_ELIGIBILITY": ("INGEST_FILES", "FILES")}
# Processes whose enable flag is off; every other process is enabled.
DISABLED = {"INGEST_FILES"}


def month_starts(first: dt.date, last: dt.date) -> list[dt.datetime]:
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def refresh_gate_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each downstream refresh may start at each month start of the year."""
    from ledgerkit.plans.gates import gate_decisions

    times = month_starts(dt.date(2025, 2, 1), dt.date(2026, 1, 1))
    flags = {up: 0 if up in DISABLED else 1 for up, _ in GATES.values()}
    return gate_decisions(read_table(spark, base_dir, "job_runs"), GATES, flags, times)


REFRESH_GATE_CHECK_SQL = """
WITH g(gate, upstream, category, enabled) AS (VALUES ('REFRESH_DECK', 'LOAD_ACTUALS', 'ACT', 1),
  ('SCORE_LIGHTS', 'REFRESH_DECK', 'DECK', 1), ('SYNC_ELIGIBILITY', 'INGEST_FILES', 'FILES', 0)),
t AS (SELECT CAST(ts AS TIMESTAMP) AS check_time
      FROM generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) s(ts)),
f AS (SELECT check_time, (SELECT process_name FROM job_runs r WHERE r.ended_at <= t.check_time
                          ORDER BY ended_at DESC, run_id DESC LIMIT 1) AS last_process FROM t),
l AS (SELECT g.gate, t.check_time, (SELECT log_text FROM job_runs r WHERE r.category = g.category
        AND r.started_at <= t.check_time ORDER BY started_at DESC, run_id DESC LIMIT 1) AS log_text
      FROM g CROSS JOIN t)
SELECT g.gate, l.check_time, g.upstream,
  COALESCE(f.last_process = g.upstream AND g.enabled = 1 AND lower(l.log_text) LIKE '%end%', FALSE) AS fire
FROM g JOIN l ON l.gate = g.gate JOIN f ON f.check_time = l.check_time"""

RUN_LOG_PUBLISH_SQL = f"""
SELECT r.run_id, category, ended_at AS logged_at, CASE WHEN lower(log_text) LIKE 'error%' THEN 0 ELSE 1 END AS return_status,
  process_name || ': ' || CASE WHEN lower(log_text) LIKE 'error%' THEN log_text
    ELSE 'Process Completed. | Inserted Rows: ' || COALESCE(CAST(rows_loaded AS VARCHAR), '') || ' | Elapsed time: ' || elapsed END AS message
FROM job_runs r JOIN ({RUN_DURATION_HMS_SQL}) d ON d.run_id = r.run_id"""
