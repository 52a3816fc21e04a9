"""Plan-refresh jobs: normalisation, ids, slice replacement, appends, merges, blend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.jobs.reporting import carve_out_mapping
from ledgerkit.operators.keys import with_ids
from ledgerkit.plans import plan_refresh as pr
from ledgerkit.session import work_path
from ledgerkit.sources.tables import FACT_COLUMNS, append, read_table

CONTEXT = pr.PlanContext(year=2025, month=9, quarter=3)
# KPIs whose closed forecast quarters are replaced by actuals.
BLEND_KPIS = ["K100", "K101"]
LOADED_AT = dt.datetime(2026, 1, 1)


def _plan_rows(spark, base_dir):
    return pr.normalise_plan(read_table(spark, base_dir, "plan_lines"),
                             read_table(spark, base_dir, "kpi_catalog"), CONTEXT)


def plan_normalise(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan upload lines mapped to long KPI rows and summed per key."""
    return _plan_rows(spark, base_dir)


def surrogate_key_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised plan rows numbered after the highest id already in the fact."""
    top = read_table(spark, base_dir, "kpi_entries").agg(F.max("entry_id")).scalar()
    rows = with_ids(_plan_rows(spark, base_dir), pr.PLAN_KEY, start=F.coalesce(top, F.lit(0)) + 1,
                    id_col="entry_id")
    return rows.select("entry_id", "kpi_key", "oru_key", "mru_key", "data_type", "type", "years",
                       "months", "currency", "value")


def replace_source_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact with the budget slice of the year replaced by fresh plan rows."""
    kpi = read_table(spark, base_dir, "kpi_entries")
    new = pr.as_fact_rows(_plan_rows(spark, base_dir), CONTEXT, entry_id=None, sls_mkt_key=None,
                          comm_team=None)
    return pr.replace_budget_slice(kpi, new, CONTEXT).select(*FACT_COLUMNS)


def append_aligned_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan lines appended to the fact by column name, missing columns as NULL."""
    kpi = read_table(spark, base_dir, "kpi_entries")
    plan = read_table(spark, base_dir, "plan_lines").select(
        F.col("line_id").alias("entry_id"), F.lit("PLAN_UPLOAD").alias("source"),
        F.col("plan_item").alias("kpi_key"), F.col("oru").alias("oru_key"),
        F.col("business").alias("mru_key"), "currency", F.col("amount").alias("value"), "loaded_at")
    return append(plan, kpi)


def merge_scoped_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised plan rows merged into the fact within the budget scope."""
    kpi = read_table(spark, base_dir, "kpi_entries")
    return pr.merge_plan_into_fact(kpi, _plan_rows(spark, base_dir), CONTEXT)


def forecast_blend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed forecast quarters replaced by actuals; ITQ, YTQ and FY recomputed."""
    out = pr.blend_actuals(read_table(spark, base_dir, "kpi_entries"), CONTEXT, BLEND_KPIS)
    return out.select("source", "kpi_key", "oru_key", "mru_key", "sls_mkt_key", "comm_team", "currency",
                      "data_type", "type", "years", "months", "value")


def plan_refresh_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published fact after a monthly plan refresh of the budget slice."""
    kpi = read_table(spark, base_dir, "kpi_entries")
    rows = pr.refresh_rows(_plan_rows(spark, base_dir), kpi, CONTEXT, carve_out_mapping(spark), BLEND_KPIS)
    return pr.replace_budget_slice(kpi, rows, CONTEXT).select(*FACT_COLUMNS)


def plan_upload_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fault of every plan upload line; the faulty lines are kept in a quarantine table."""
    raw, root = read_table(spark, base_dir, "plan_lines"), work_path(spark, "plan_uploads")
    found = pr.upload_violations(raw, read_table(spark, base_dir, "kpi_catalog"), read_table(spark, base_dir, "units"), CONTEXT)
    found.write.parquet(f"{root}/violations")
    violations = spark.read.parquet(f"{root}/violations")
    pr.quarantine_uploads(raw, violations, f"{root}/quarantine")
    return violations


def comparable_sales_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth of planned comparable sales over last year per market and in total, by period."""
    return pr.comparable_growth(_plan_rows(spark, base_dir), CONTEXT)


_FACT_SQL = ", ".join(FACT_COLUMNS)

PLAN_NORMALISE_SQL = r"""
WITH l AS (
  SELECT *, upper(trim(currency)) AS cur,
    COALESCE(regexp_full_match(time_label, '[0-9]{4}\.(TOTAL|Q[1-4]|0[1-9]|1[0-2])'), FALSE) AS ok,
    CAST(substr(time_label, 1, 4) AS INTEGER) AS ly, substr(time_label, 6) AS sfx,
    CASE upper(trim(business)) WHEN 'BU-OLD-7' THEN 'BU21' WHEN 'BU-OLD-9' THEN 'BU23' ELSE upper(trim(business)) END AS mru
  FROM plan_lines WHERE version = 'A2025'),
p AS (
  SELECT *, CASE WHEN sfx = 'TOTAL' THEN 'FY' WHEN sfx LIKE 'Q%' THEN 'ITQ' ELSE 'ITM' END AS tp,
    CASE WHEN sfx = 'TOTAL' THEN 12 WHEN sfx LIKE 'Q%' THEN CAST(substr(sfx, 2) AS INTEGER) ELSE CAST(sfx AS INTEGER) END AS per
  FROM l WHERE ok),
r AS (
  SELECT CASE ly WHEN 2025 THEN 'CS_CY' WHEN 2024 THEN 'CS_LY' END AS kpi_key, oru AS oru_key, mru AS mru_key,
    tp AS type, 2025 AS years, per AS months, 'EUR' AS currency, amount
  FROM p WHERE cur = 'PR3' AND ly IN (2024, 2025)
  UNION ALL
  SELECT c.kpi_key, oru, mru, tp, ly, per, cur, amount
  FROM p JOIN kpi_catalog c ON upper(rtrim(p.plan_item)) = upper(rtrim(c.source_kpi))
  WHERE cur = 'EUR' OR (cur = 'LC' AND c.kpi_key IN ('K160', 'K161')))
SELECT kpi_key, oru_key, mru_key, 'TGT' AS data_type, type, years, months, currency,
  CAST(SUM(amount) AS DECIMAL(38,6)) AS value
FROM r GROUP BY kpi_key, oru_key, mru_key, type, years, months, currency"""

SURROGATE_KEY_ASSIGN_SQL = f"""
WITH n AS ({PLAN_NORMALISE_SQL})
SELECT (SELECT MAX(entry_id) FROM kpi_entries)
       + ROW_NUMBER() OVER (ORDER BY kpi_key NULLS FIRST, oru_key NULLS FIRST, mru_key NULLS FIRST,
                                     type NULLS FIRST, years NULLS FIRST, months NULLS FIRST, currency NULLS FIRST) AS entry_id,
  kpi_key, oru_key, mru_key, data_type, type, years, months, currency, value
FROM n"""

REPLACE_SOURCE_SLICE_SQL = f"""
WITH n AS ({PLAN_NORMALISE_SQL})
SELECT {_FACT_SQL} FROM kpi_entries WHERE NOT COALESCE(source = 'SRC_BUDGET' AND years = 2025, FALSE)
UNION ALL
SELECT CAST(NULL AS BIGINT), 'SRC_BUDGET', kpi_key, NULL, mru_key, oru_key, NULL, data_type, type, months, years,
  currency, value, TIMESTAMP '2026-01-01 00:00:00' FROM n WHERE years = 2025"""

APPEND_ALIGNED_ROWS_SQL = f"""
SELECT {_FACT_SQL} FROM kpi_entries
UNION ALL
SELECT line_id, 'PLAN_UPLOAD', plan_item, NULL, business, oru, NULL, NULL, NULL, NULL, NULL, currency,
  CAST(amount AS DECIMAL(38,6)), loaded_at FROM plan_lines"""

MERGE_SCOPED_FACTS_SQL = f"""
WITH n AS ({PLAN_NORMALISE_SQL}),
s AS (SELECT * FROM n WHERE years = 2025),
t AS (SELECT *, COALESCE(source = 'SRC_BUDGET' AND data_type = 'TGT' AND years = 2025, FALSE) AS sc FROM kpi_entries)
SELECT {_FACT_SQL} FROM t WHERE NOT sc
UNION ALL
SELECT t.entry_id, t.source, t.kpi_key, t.sls_mkt_key, t.mru_key, t.oru_key, t.comm_team, t.data_type, t.type,
  t.months, t.years, t.currency, s.value, TIMESTAMP '2026-01-01 00:00:00'
FROM t JOIN s ON t.kpi_key = s.kpi_key AND t.oru_key = s.oru_key AND t.mru_key = s.mru_key AND t.type = s.type
  AND t.years = s.years AND t.months = s.months AND t.currency = s.currency
WHERE t.sc
UNION ALL
SELECT NULL, 'SRC_BUDGET', s.kpi_key, NULL, s.mru_key, s.oru_key, NULL, 'TGT', s.type, s.months, s.years,
  s.currency, s.value, TIMESTAMP '2026-01-01 00:00:00'
FROM s WHERE NOT EXISTS (
  SELECT 1 FROM t WHERE t.sc AND t.kpi_key = s.kpi_key AND t.oru_key = s.oru_key AND t.mru_key = s.mru_key
    AND t.type = s.type AND t.years = s.years AND t.months = s.months AND t.currency = s.currency)"""

FORECAST_BLEND_SQL = """
WITH q AS (
  SELECT source, kpi_key, oru_key, mru_key, sls_mkt_key, comm_team, currency, months AS q, SUM(value) AS v
  FROM kpi_entries
  WHERE years = 2025 AND type = 'ITQ' AND months BETWEEN 1 AND 4 AND kpi_key IN ('K100', 'K101')
    AND ((months < 4 AND data_type = 'ACT') OR (months >= 4 AND data_type = 'FC'))
  GROUP BY ALL)
SELECT source, kpi_key, oru_key, mru_key, sls_mkt_key, comm_team, currency, 'FC' AS data_type, 'ITQ' AS type,
  2025 AS years, q AS months, v AS value FROM q
UNION ALL
SELECT source, kpi_key, oru_key, mru_key, sls_mkt_key, comm_team, currency, 'FC', 'YTQ', 2025, 0,
  SUM(CASE WHEN q <= 3 THEN v END) FROM q GROUP BY ALL
UNION ALL
SELECT source, kpi_key, oru_key, mru_key, sls_mkt_key, comm_team, currency, 'FC', 'FY', 2025, 12, SUM(v)
FROM q GROUP BY ALL"""

_SERIES = "source, kpi_key, oru_key, mru_key, sls_mkt_key, comm_team, data_type, currency, years"
_REMAP_KEYS = "source, kpi_key, mru_key, sls_mkt_key, comm_team, data_type, type, years, months, currency"

PLAN_REFRESH_LOAD_SQL = f"""
WITH n AS ({PLAN_NORMALISE_SQL}),
s1 AS (SELECT 'SRC_BUDGET' AS source, kpi_key, CAST(NULL AS VARCHAR) AS sls_mkt_key, mru_key, oru_key,
         CAST(NULL AS VARCHAR) AS comm_team, data_type, type, months, years, currency, value FROM n),
ptd AS (
  SELECT {_SERIES}, 'YTD' AS type, 0 AS months, SUM(value) AS value FROM s1
  WHERE type = 'ITM' AND months BETWEEN 1 AND 9 GROUP BY ALL
  UNION ALL
  SELECT {_SERIES}, 'YTQ', 0, SUM(value) FROM s1 WHERE type = 'ITQ' AND months BETWEEN 1 AND 3 GROUP BY ALL),
s2 AS (SELECT source, kpi_key, sls_mkt_key, mru_key, oru_key, comm_team, data_type, type, months, years, currency, value FROM s1
       UNION ALL
       SELECT source, kpi_key, sls_mkt_key, mru_key, oru_key, comm_team, data_type, type, months, years, currency, value FROM ptd),
m(to_unit, from_unit, multiplier) AS (VALUES ('CARVE_4410', 'OS22385', 1), ('CARVE_4410', 'OS27155', 1),
  ('OR4410_EX', 'OR4410', 1), ('OR4410_EX', 'OS22385', -1), ('OR4410_EX', 'OS27155', -1)),
rm AS (SELECT m.to_unit AS oru_key, {_REMAP_KEYS}, CAST(SUM(multiplier * value) AS DECIMAL(38,6)) AS value
       FROM s2 JOIN m ON s2.oru_key = m.from_unit GROUP BY ALL),
b AS ({FORECAST_BLEND_SQL}),
u AS (
  SELECT kpi_key, sls_mkt_key, mru_key, oru_key, comm_team, data_type, type, months, years, currency, value FROM s2
  UNION ALL
  SELECT kpi_key, sls_mkt_key, mru_key, oru_key, comm_team, data_type, type, months, years, currency, value FROM rm
  UNION ALL
  SELECT kpi_key, sls_mkt_key, mru_key, oru_key, comm_team, data_type, type, months, years, currency, value FROM b)
SELECT {_FACT_SQL} FROM kpi_entries WHERE NOT COALESCE(source = 'SRC_BUDGET' AND years = 2025, FALSE)
UNION ALL
SELECT CAST(NULL AS BIGINT), 'SRC_BUDGET', kpi_key, sls_mkt_key, mru_key, oru_key, comm_team, data_type, type,
  months, years, currency, value, TIMESTAMP '2026-01-01 00:00:00' FROM u WHERE years = 2025"""

PLAN_UPLOAD_VIOLATIONS_SQL = r"""
WITH l AS (SELECT *, upper(trim(currency, ' ')) AS cur,
  CASE upper(trim(business, ' ')) WHEN 'BU-OLD-7' THEN 'BU21' WHEN 'BU-OLD-9' THEN 'BU23' ELSE upper(trim(business, ' ')) END AS bu FROM plan_lines)
SELECT line_id, 'time_label' AS "check", time_label AS value FROM l
WHERE NOT COALESCE(regexp_full_match(time_label, '[0-9]{4}\.(TOTAL|Q[1-4]|0[1-9]|1[0-2])'), FALSE)
UNION ALL SELECT line_id, 'currency', currency FROM l WHERE COALESCE(cur, '') NOT IN ('EUR', 'LC', 'PR1', 'PR2', 'PR3')
UNION ALL SELECT line_id, 'plan_item', plan_item FROM l WHERE cur IN ('EUR', 'LC')
  AND NOT EXISTS (SELECT 1 FROM kpi_catalog c WHERE upper(rtrim(c.source_kpi, ' ')) = upper(rtrim(l.plan_item, ' ')))
UNION ALL SELECT line_id, 'business', business FROM l WHERE NOT EXISTS (SELECT 1 FROM units WHERE unit_kind = 'MRU' AND unit_key = bu)
UNION ALL SELECT line_id, 'oru', oru FROM l WHERE NOT EXISTS (SELECT 1 FROM units WHERE unit_kind = 'ORU' AND unit_key = oru)
UNION ALL SELECT line_id, 'amount', NULL FROM l WHERE amount IS NULL"""

COMPARABLE_SALES_GROWTH_SQL = f"""
WITH n AS (SELECT * FROM ({PLAN_NORMALISE_SQL}) WHERE kpi_key IN ('CS_CY', 'CS_LY')),
s AS (
  SELECT 'MARKET' AS level, oru_key, type, months, SUM(CASE WHEN kpi_key = 'CS_CY' THEN value END) AS cy,
    SUM(CASE WHEN kpi_key = 'CS_LY' THEN value END) AS ly FROM n GROUP BY ALL
  UNION ALL
  SELECT 'TOTAL', 'ALL', type, months, SUM(CASE WHEN kpi_key = 'CS_CY' THEN value END), SUM(CASE WHEN kpi_key = 'CS_LY' THEN value END)
  FROM n GROUP BY ALL)
SELECT level, oru_key, type, months, cy AS sales_cy, ly AS sales_ly, CAST(cy AS DOUBLE) / NULLIF(CAST(ly AS DOUBLE), 0) - 1 AS growth
FROM s"""
