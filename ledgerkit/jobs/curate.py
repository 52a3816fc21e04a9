"""Jobs that clean the loaded KPI fact and report what is missing from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.jobs import quality, reporting
from ledgerkit.plans import curate
from ledgerkit.session import work_path
from ledgerkit.sources.tables import NATURAL_KEY, read_table

RULES = curate.FactRules(quality.REQUIRED, quality.ALLOWED, quality.TEXT_LIMITS, quality.NUMBER_RANGES)
# The first year that actuals are expected for.
FIRST_YEAR = 2022


def kpi_fact_curate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The KPI fact with one spelling per key, one load per value and no unusable rows."""
    return curate.curate_fact(read_table(spark, base_dir, "kpi_entries"), RULES, quality.master_keys(spark, base_dir),
                              work_path(spark, "kpi_fact"))


def missing_actuals_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months for which a source delivered no actuals of a KPI and market."""
    return curate.missing_actuals(read_table(spark, base_dir, "kpi_entries"), FIRST_YEAR, reporting.YEAR, reporting.MONTH)


_TEXTS = ["source", "kpi_key", "sls_mkt_key", "mru_key", "oru_key", "comm_team", "data_type", "type", "currency"]
_CLEAN_SQL = "SELECT entry_id, months, years, value, loaded_at, " + ", ".join(
    f"NULLIF(translate(trim({c}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS {c}"
    for c in _TEXTS) + " FROM kpi_entries"

KPI_FACT_CURATE_SQL = f"""
WITH c AS ({_CLEAN_SQL}),
v AS (
  SELECT * FROM c
  WHERE source IS NOT NULL AND years BETWEEN 0 AND 9999 AND months BETWEEN 0 AND 99 AND value IS NOT NULL
    AND data_type IN ('ACT', 'TGT', 'FC') AND type IN ('ITM', 'ITQ', 'FY', 'YTD', 'YTQ') AND currency IN ('EUR', 'USD', 'LC')
    AND kpi_key IN (SELECT kpi_key FROM kpi_catalog) AND oru_key IN (SELECT unit_key FROM units WHERE unit_kind = 'ORU')
    AND (mru_key IS NULL OR mru_key IN (SELECT unit_key FROM units WHERE unit_kind = 'MRU'))
    AND {" AND ".join(f"COALESCE(length({c}), 0) <= 50" for c in _TEXTS)})
SELECT entry_id, source, kpi_key, sls_mkt_key, mru_key, oru_key, comm_team, data_type, type, months, years, currency, value, loaded_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {", ".join(NATURAL_KEY)} ORDER BY loaded_at DESC, entry_id DESC) AS rn FROM v)
WHERE rn = 1"""

MISSING_ACTUALS_REPORT_SQL = f"""
WITH d AS (
  SELECT DISTINCT source, kpi_key, oru_key, make_date(years, months, 1) AS m FROM ({_CLEAN_SQL})
  WHERE data_type = 'ACT' AND type = 'ITM' AND years BETWEEN 2022 AND 2025 AND months BETWEEN 1 AND 12 AND value IS NOT NULL
    AND source IS NOT NULL AND kpi_key IS NOT NULL AND oru_key IS NOT NULL AND years * 12 + months <= 2025 * 12 + 9),
n AS (SELECT *, COALESCE(LEAD(m) OVER (PARTITION BY source, kpi_key, oru_key ORDER BY m), DATE '2025-10-01') AS nx FROM d)
SELECT source, kpi_key, oru_key, CAST(m + INTERVAL 1 MONTH AS DATE) AS missing_from, CAST(nx - INTERVAL 1 MONTH AS DATE) AS missing_to,
  CAST(date_diff('month', m, nx) - 1 AS INTEGER) AS months_missing, nx = DATE '2025-10-01' AS is_open
FROM n WHERE date_diff('month', m, nx) > 1"""
