"""Merit-eligibility jobs over the grid, processes, employee history and ratings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.text import optional_eq
from ledgerkit.operators.joins import checked_broadcast
from ledgerkit.plans import eligibility as el
from ledgerkit.session import work_path
from ledgerkit.sources.tables import read_table, snapshot

STAMP = dt.datetime(2026, 1, 1)
FILTER_SCOPE, FILTER_PROCESS = 3, -1


def _inputs(spark, base_dir):
    return (read_table(spark, base_dir, "eligibility_grid"), read_table(spark, base_dir, "merit_processes"),
            read_table(spark, base_dir, "employee_history"), read_table(spark, base_dir, "ratings"))


def eligibility_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eligibility grid after syncing every open process."""
    return el.sync_grid(*_inputs(spark, base_dir), el.SyncOptions(stamp=STAMP))


def eligibility_exclusions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who the sync leaves out of each open process and why, to object before it runs."""
    grid, procs, hist, _ = _inputs(spark, base_dir)
    return el.exclusions(grid, procs, hist)


def merge_action_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserted, updated and deleted rows of both merges of the sync."""
    return el.sync_action_counts(*_inputs(spark, base_dir), el.SyncOptions(stamp=STAMP))


def eligible_headcount_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligible employees, hidden ones and salary total per open process and company."""
    grid, procs, hist, ratings = _inputs(spark, base_dir)
    opts = el.SyncOptions(stamp=STAMP)
    eligible = el.eligible_rows(procs, hist, ratings, opts)
    synced = el.sync_grid(grid, procs, hist, ratings, opts, eligible)
    open_ids = el.open_processes(procs, opts).select("process_id")
    rows = synced.join(checked_broadcast(open_ids), "process_id", "left_semi")
    rows = rows.join(eligible.select(*el.GRID_KEY, "annual_salary"), el.GRID_KEY, "left")
    return rows.groupBy("process_id", "company_code").agg(
        F.count("*").alias("employees"), F.count_if(F.col("hidden_flag") == 1).alias("hidden"),
        F.sum("annual_salary").cast("decimal(38,6)").alias("salary_total"))


def merge_update_frozen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid status and hidden flags refreshed from history, frozen flags kept."""
    grid, procs, hist, _ = _inputs(spark, base_dir)
    return el.refresh_status(grid, procs, hist, STAMP)


def update_from_renumber(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid ratings set from the latest rating of each process year."""
    grid, procs, _, ratings = _inputs(spark, base_dir)
    return el.refresh_ratings(grid, procs, ratings)


def optional_scope_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid rows of one scope; the process parameter -1 applies no filter."""
    grid = read_table(spark, base_dir, "eligibility_grid")
    return grid.filter(optional_eq("scope_id", FILTER_SCOPE) & optional_eq("process_id", FILTER_PROCESS))


def snapshot_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """A backup copy ``BKP_eligibility_grid`` of the grid, written before any change and
    returned as read back."""
    grid = read_table(spark, base_dir, "eligibility_grid")
    return snapshot(grid, work_path(spark, "snapshots", "BKP_eligibility_grid", unique=False))


_GRID_COLS = ("process_id, employee_code, scope_id, status, hidden_flag, hidden_flag_frozen, company_code, "
              "country_code, job_code, rating_id, nb_months, updated_at")

_ELIGIBLE_SQL = """
op AS (SELECT * FROM merit_processes WHERE NOT is_archived),
pc AS (SELECT process_id, scope_id, year, eligibility_cutoff, data_cutoff, unnest(company_codes) AS company_code FROM op),
m AS (
  SELECT pc.process_id, h.employee_code, pc.scope_id, pc.year, pc.data_cutoff, h.status, h.job_code,
    ROW_NUMBER() OVER (PARTITION BY pc.process_id, h.employee_code ORDER BY h.start_date DESC, h.history_id DESC) AS rn
  FROM pc JOIN employee_history h ON h.company_code = pc.company_code
   AND h.start_date <= pc.eligibility_cutoff AND pc.eligibility_cutoff <= h.end_date
  WHERE h.status IS NOT NULL AND (h.termination_date IS NULL OR h.termination_date >= pc.eligibility_cutoff)),
e AS (SELECT * FROM m WHERE rn = 1),
a AS (
  SELECT pc.process_id, h.employee_code, h.company_code, h.country_code, h.nb_months, h.annual_salary,
    ROW_NUMBER() OVER (PARTITION BY pc.process_id, h.employee_code ORDER BY h.start_date DESC, h.history_id DESC) AS rn
  FROM pc JOIN employee_history h ON h.company_code = pc.company_code
   AND h.start_date <= pc.data_cutoff AND pc.data_cutoff <= h.end_date),
r AS (
  SELECT employee_code, year, rating_id,
    ROW_NUMBER() OVER (PARTITION BY employee_code, year ORDER BY rated_at DESC, rating_id DESC NULLS LAST) AS rn
  FROM ratings),
src AS (
  SELECT e.process_id, e.employee_code, e.scope_id, e.status, a.company_code,
    COALESCE(a.country_code, '') AS country_code, e.job_code, r.rating_id,
    COALESCE(a.nb_months, 12) AS nb_months, a.annual_salary
  FROM e LEFT JOIN a ON a.process_id = e.process_id AND a.employee_code = e.employee_code AND a.rn = 1
  LEFT JOIN r ON r.employee_code = e.employee_code AND r.year = e.year AND r.rn = 1),
g AS (SELECT g.*, g.process_id IN (SELECT process_id FROM op) AS is_open FROM eligibility_grid g)"""

ELIGIBILITY_SYNC_SQL = f"""
WITH {_ELIGIBLE_SQL}
SELECT {_GRID_COLS} FROM g WHERE NOT is_open
UNION ALL
SELECT g.process_id, g.employee_code, s.scope_id, s.status,
  CASE WHEN g.hidden_flag_frozen = 1 THEN g.hidden_flag WHEN s.status = 0 THEN 1 END,
  g.hidden_flag_frozen, s.company_code, s.country_code, s.job_code, s.rating_id, s.nb_months,
  TIMESTAMP '2026-01-01 00:00:00'
FROM g JOIN src s ON s.process_id = g.process_id AND s.employee_code = g.employee_code WHERE g.is_open
UNION ALL
SELECT s.process_id, s.employee_code, s.scope_id, s.status, CASE WHEN s.status = 0 THEN 1 END, 0,
  s.company_code, s.country_code, s.job_code, s.rating_id, s.nb_months, TIMESTAMP '2026-01-01 00:00:00'
FROM src s WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.process_id = s.process_id AND g.employee_code = s.employee_code)"""

MERGE_ACTION_COUNTS_SQL = f"""
WITH {_ELIGIBLE_SQL},
c AS (
  SELECT
    (SELECT COUNT(*) FROM src s WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.process_id = s.process_id AND g.employee_code = s.employee_code)) AS ins,
    (SELECT COUNT(*) FROM g JOIN src s ON s.process_id = g.process_id AND s.employee_code = g.employee_code WHERE g.is_open) AS upd,
    (SELECT COUNT(*) FROM g WHERE g.is_open AND NOT EXISTS (SELECT 1 FROM src s WHERE s.process_id = g.process_id AND s.employee_code = g.employee_code)) AS del)
SELECT 'sync' AS merge_name, 'INSERT' AS action, ins AS rows FROM c
UNION ALL SELECT 'sync', 'UPDATE', upd FROM c
UNION ALL SELECT 'sync', 'DELETE', del FROM c
UNION ALL SELECT 'hidden_flag', 'INSERT', 0 FROM c
UNION ALL SELECT 'hidden_flag', 'UPDATE', ins + upd FROM c
UNION ALL SELECT 'hidden_flag', 'DELETE', 0 FROM c"""

ELIGIBLE_HEADCOUNT_BY_COMPANY_SQL = f"""
WITH {_ELIGIBLE_SQL},
synced AS ({ELIGIBILITY_SYNC_SQL.replace("WITH " + _ELIGIBLE_SQL, "")})
SELECT y.process_id, y.company_code, COUNT(*) AS employees, COUNT(*) FILTER (WHERE y.hidden_flag = 1) AS hidden,
  CAST(SUM(s.annual_salary) AS DECIMAL(38,6)) AS salary_total
FROM synced y JOIN src s ON s.process_id = y.process_id AND s.employee_code = y.employee_code
WHERE y.process_id IN (SELECT process_id FROM op)
GROUP BY y.process_id, y.company_code"""

MERGE_UPDATE_FROZEN_SQL = f"""
WITH h AS (
  SELECT g.process_id, g.employee_code, h.status,
    ROW_NUMBER() OVER (PARTITION BY g.process_id, g.employee_code ORDER BY h.start_date DESC, h.history_id DESC) AS rn
  FROM (SELECT DISTINCT process_id, employee_code FROM eligibility_grid) g
  JOIN merit_processes p ON p.process_id = g.process_id
  JOIN employee_history h ON h.employee_code = g.employee_code
   AND h.start_date <= p.eligibility_cutoff AND p.eligibility_cutoff <= h.end_date),
f AS (SELECT * FROM h WHERE rn = 1)
SELECT g.process_id, g.employee_code, g.scope_id,
  CASE WHEN f.rn IS NOT NULL THEN f.status ELSE g.status END AS status,
  CASE WHEN f.rn IS NULL THEN g.hidden_flag WHEN g.hidden_flag_frozen = 1 THEN g.hidden_flag
       WHEN f.status = 0 THEN 1 END AS hidden_flag,
  g.hidden_flag_frozen, g.company_code, g.country_code, g.job_code, g.rating_id, g.nb_months,
  CASE WHEN f.rn IS NOT NULL THEN TIMESTAMP '2026-01-01 00:00:00' ELSE g.updated_at END AS updated_at
FROM eligibility_grid g LEFT JOIN f ON f.process_id = g.process_id AND f.employee_code = g.employee_code"""

UPDATE_FROM_RENUMBER_SQL = """
WITH r AS (
  SELECT employee_code, year, rating_id,
    ROW_NUMBER() OVER (PARTITION BY employee_code, year ORDER BY rated_at DESC, rating_id DESC NULLS LAST) AS rn
  FROM ratings)
SELECT g.process_id, g.employee_code, g.scope_id, g.status, g.hidden_flag, g.hidden_flag_frozen, g.company_code,
  g.country_code, g.job_code, CASE WHEN r.rn IS NOT NULL THEN r.rating_id ELSE g.rating_id END AS rating_id,
  g.nb_months, g.updated_at
FROM eligibility_grid g LEFT JOIN merit_processes p ON p.process_id = g.process_id
LEFT JOIN r ON r.employee_code = g.employee_code AND r.year = p.year AND r.rn = 1"""

ELIGIBILITY_EXCLUSIONS_SQL = """
WITH op AS (SELECT * FROM merit_processes WHERE NOT is_archived),
h AS (
  SELECT op.process_id, op.eligibility_cutoff AS cutoff, h.* FROM op
  JOIN employee_history h ON list_contains(op.company_codes, h.company_code)),
v AS (SELECT * FROM h WHERE start_date <= cutoff AND cutoff <= end_date),
g AS (SELECT DISTINCT process_id, employee_code FROM eligibility_grid WHERE process_id IN (SELECT process_id FROM op)),
c AS (SELECT process_id, employee_code FROM h UNION SELECT process_id, employee_code FROM g)
SELECT process_id, employee_code,
  CASE WHEN (process_id, employee_code) NOT IN (SELECT (process_id, employee_code) FROM h) THEN 'NOT_IN_SCOPE'
       WHEN (process_id, employee_code) NOT IN (SELECT (process_id, employee_code) FROM v) THEN 'NOT_EMPLOYED'
       WHEN (process_id, employee_code) NOT IN (SELECT (process_id, employee_code) FROM v WHERE status IS NOT NULL)
         THEN 'NO_STATUS' ELSE 'TERMINATED' END AS reason,
  (process_id, employee_code) IN (SELECT (process_id, employee_code) FROM g) AS in_grid
FROM c
WHERE (process_id, employee_code) NOT IN (
  SELECT (process_id, employee_code) FROM v
  WHERE status IS NOT NULL AND (termination_date IS NULL OR termination_date >= cutoff))"""

OPTIONAL_SCOPE_FILTER_SQL = "SELECT * FROM eligibility_grid WHERE scope_id = 3"

SNAPSHOT_TABLE_SQL = "SELECT * FROM eligibility_grid"
