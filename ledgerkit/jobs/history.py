"""Employee-history jobs: point-in-time matches and overlapping validity intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators.joins import checked_broadcast
from ledgerkit.operators.temporal import interval_overlaps, point_in_time, without_overlaps
from ledgerkit.session import work_path
from ledgerkit.sources.tables import read_table, snapshot


def process_companies(processes: DataFrame) -> DataFrame:
    """One row per merit process and company of its scope."""
    return processes.select("*", F.explode("company_codes").alias("company_code")).drop("company_codes")


def point_in_time_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows valid at each process's eligibility cutoff, within its companies."""
    procs = process_companies(read_table(spark, base_dir, "merit_processes")) \
        .select("process_id", "company_code", "eligibility_cutoff")
    hist = read_table(spark, base_dir, "employee_history") \
        .select("history_id", "employee_code", "company_code", "start_date", "end_date")
    out = point_in_time(checked_broadcast(procs), hist, ["company_code"], "eligibility_cutoff")
    return out.select("process_id", "history_id", "employee_code")


def employee_history_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of one employee's history records whose validity intervals overlap."""
    hist = read_table(spark, base_dir, "employee_history")
    return interval_overlaps(hist, "employee_code", "history_id", "start_date", "end_date")


def employee_timeline_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """The employee history without overlaps, written as a table and returned as read back."""
    hist = read_table(spark, base_dir, "employee_history")
    runs = without_overlaps(hist, "employee_code", "history_id", "start_date", "end_date")
    return snapshot(runs.select(
        "employee_code", "valid_from", "valid_to", "history_id", "company_code", "country_code", "job_code", "status",
        "nb_months", "termination_date", "annual_salary"), work_path(spark, "history", "timeline"))


POINT_IN_TIME_HISTORY_SQL = """
SELECT p.process_id, h.history_id, h.employee_code
FROM (SELECT process_id, eligibility_cutoff, unnest(company_codes) AS company_code FROM merit_processes) p
JOIN employee_history h ON h.company_code = p.company_code
 AND h.start_date <= p.eligibility_cutoff AND p.eligibility_cutoff <= h.end_date"""

EMPLOYEE_HISTORY_OVERLAPS_SQL = """
SELECT a.employee_code, a.history_id AS history_id_a, b.history_id AS history_id_b,
  CAST(datediff('day', greatest(a.start_date, b.start_date), least(a.end_date, b.end_date)) + 1 AS INTEGER) AS overlap_days
FROM employee_history a JOIN employee_history b
  ON a.employee_code = b.employee_code AND a.history_id < b.history_id
 AND a.start_date <= b.end_date AND b.start_date <= a.end_date
WHERE a.start_date IS NOT NULL AND a.end_date IS NOT NULL AND b.start_date IS NOT NULL AND b.end_date IS NOT NULL"""

# Days on which the counting row can change are starts and days after an end.
EMPLOYEE_TIMELINE_REBUILD_SQL = """
WITH h AS (SELECT * FROM employee_history WHERE start_date <= end_date),
b AS (SELECT employee_code, start_date AS day FROM h UNION SELECT employee_code, end_date + 1 FROM h),
s AS (SELECT employee_code, day, LEAD(day) OVER (PARTITION BY employee_code ORDER BY day) - 1 AS last_day FROM b),
w AS (
  SELECT s.employee_code, s.day, s.last_day, arg_max(h.history_id, (h.start_date, h.history_id)) AS history_id
  FROM s JOIN h ON h.employee_code = s.employee_code AND h.start_date <= s.day AND s.day <= h.end_date
  GROUP BY ALL),
n AS (
  SELECT *, CASE WHEN LAG(history_id) OVER o = history_id AND LAG(last_day) OVER o + 1 = day THEN 0 ELSE 1 END AS fresh
  FROM w WINDOW o AS (PARTITION BY employee_code ORDER BY day)),
r AS (SELECT *, SUM(fresh) OVER (PARTITION BY employee_code ORDER BY day) AS run FROM n),
t AS (
  SELECT employee_code, MIN(day) AS valid_from, MAX(last_day) AS valid_to, history_id
  FROM r GROUP BY employee_code, run, history_id)
SELECT t.employee_code, CAST(t.valid_from AS DATE) AS valid_from, CAST(t.valid_to AS DATE) AS valid_to, history_id,
  h.company_code, h.country_code, h.job_code, h.status, h.nb_months, h.termination_date, h.annual_salary
FROM t JOIN h USING (history_id)"""
