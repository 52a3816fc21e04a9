"""Jobs that publish rows in the reporting deck and in the report table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.jobs import reporting
from ledgerkit.plans import deck, lights
from ledgerkit.session import work_path
from ledgerkit.sources.tables import read_table

LOADED_AT = dt.datetime(2026, 1, 1)
# The deck's labels of the scenarios; the forecast is the one made in July.
VERSION_LABELS = {"ACT": "Actual", "TGT": "AOP", "FC": "RoFo(007)2025"}
GROWTH_YEARS = [reporting.YEAR - 1, reporting.YEAR]


def _growth_step(spark, base_dir):
    return deck.growth_step(reporting.growth_deck_load(spark, base_dir), GROWTH_YEARS, VERSION_LABELS, LOADED_AT)


def _publish(spark, base_dir, steps, job):
    return deck.publish_deck(read_table(spark, base_dir, "deck_rows"), steps, work_path(spark, job), job, LOADED_AT)


def growth_deck_replace(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deck with the growth rows of both loaded years replaced."""
    return _publish(spark, base_dir, [_growth_step(spark, base_dir)], "growth_deck_replace")


def deck_load_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deck after growth rows and then forecast accuracy and rank rows were replaced."""
    accuracy = deck.accuracy_step(reporting.forecast_accuracy_ranked(spark, base_dir), reporting.YEAR, LOADED_AT)
    return _publish(spark, base_dir, [_growth_step(spark, base_dir), accuracy], "deck_load_run")


def deck_facts_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deck with the monthly actuals, plan and forecast of the year replaced."""
    figures = deck.figures_step(reporting.kpi_rollup_eight_sets(spark, base_dir), reporting.YEAR, VERSION_LABELS, LOADED_AT)
    return _publish(spark, base_dir, [figures], "deck_facts_load")


def traffic_light_report_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report table with the scores of the reporting month added."""
    return lights.append_lights(read_table(spark, base_dir, "report_rows"), read_table(spark, base_dir, "kpi_catalog"),
                                lights.report_comparisons(reporting.YEAR, reporting.MONTH),
                                work_path(spark, "traffic_light_report"))


_DECK = "source, kpi, oru, mru, data_type, years, period, type_period, calc_type, currency, value, loaded_at"
_STAMP = "TIMESTAMP '2026-01-01 00:00:00'"

GROWTH_DECK_REPLACE_SQL = f"""
WITH g AS ({reporting.GROWTH_DECK_LOAD_SQL})
SELECT {_DECK} FROM deck_rows
WHERE NOT COALESCE((kpi = 'CSG' OR kpi LIKE 'CSG-%') AND years IN (2024, 2025), FALSE)
UNION ALL
SELECT 'GROWTH', CASE technology WHEN 'TOTAL' THEN 'CSG' ELSE 'CSG-' || technology END, oru, mru,
  CASE data_type WHEN 'ACT' THEN 'Actual' WHEN 'TGT' THEN 'AOP' ELSE 'RoFo(007)2025' END, years, period, type_period,
  'PER', 'EUR', value, {_STAMP} FROM g"""

DECK_LOAD_RUN_SQL = f"""
WITH d AS ({GROWTH_DECK_REPLACE_SQL}), a AS ({reporting.FORECAST_ACCURACY_RANKED_SQL})
SELECT {_DECK} FROM d
WHERE NOT COALESCE(kpi IN ('FC_ACCU_HISTORICAL', 'FC_ACCU_HISTORICAL_RANK') AND years = 2025, FALSE)
UNION ALL
SELECT 'GROWTH', 'FC_ACCU_HISTORICAL', oru, 'MRU_ROOT', 'NONE', 2025, quarter, 'ITQ', 'PER', 'NONE',
  CAST(round(accuracy, 6) AS DECIMAL(26,6)), {_STAMP} FROM a
UNION ALL
SELECT 'GROWTH', 'FC_ACCU_HISTORICAL_RANK', oru, 'MRU_ROOT', 'NONE', 2025, quarter, 'ITQ', 'RANK', 'NONE', accuracy_rank, {_STAMP}
FROM a"""

DECK_FACTS_LOAD_SQL = f"""
WITH r AS ({reporting.KPI_ROLLUP_EIGHT_SETS_SQL})
SELECT {_DECK} FROM deck_rows
WHERE NOT COALESCE(source IN ('FACTS', 'PLAN') AND years = 2025 AND type_period = 'ITM', FALSE)
UNION ALL
SELECT CASE data_type WHEN 'ACT' THEN 'FACTS' ELSE 'PLAN' END, kpi_key, org_label, prod_label,
  CASE data_type WHEN 'ACT' THEN 'Actual' WHEN 'TGT' THEN 'AOP' ELSE 'RoFo(007)2025' END, 2025, months, 'ITM', 'VAL', 'EUR',
  CAST(value AS DECIMAL(26,6)), {_STAMP}
FROM r WHERE data_type IN ('ACT', 'TGT', 'FC') AND trim(org_label, ' ') <> '' AND trim(prod_label, ' ') <> ''"""

TRAFFIC_LIGHT_REPORT_APPEND_SQL = """
WITH c(name, n1, n2) AS (VALUES ('TL_ITM_ACTvsFC', 'Sep Act CY', 'Sep FC CY'), ('TL_ITQ_ACTvsPFC', 'Q3 Act CY', 'Q3 PrevFC CY'),
  ('TL_ITQ_ACTvsTGT', 'Q3 Act CY', 'Q3 Tgt CY'), ('TL_YTD_ACTvsTGT', 'YTD Act CY', 'YTQ Tgt CY'),
  ('TL_FY_FCvsTGT', 'FY FC CY', 'FY Tgt CY'), ('TL_LY_Q4_ACTvsPFC', 'Q4 Act LY', 'Q4 PreFC LY'),
  ('TL_LY_Q4_ACTvsTGT', 'Q4 Act LY', 'Q4 TGT LY')),
p AS (
  SELECT kpi_key, 'TL_ITM_ACTvsFC' AS name, pol_m_act_fc AS s FROM kpi_catalog
  UNION ALL SELECT kpi_key, 'TL_ITQ_ACTvsPFC', pol_q_act_pfc FROM kpi_catalog
  UNION ALL SELECT kpi_key, 'TL_ITQ_ACTvsTGT', pol_q_act_tgt FROM kpi_catalog
  UNION ALL SELECT kpi_key, 'TL_YTD_ACTvsTGT', pol_ytd_act_tgt FROM kpi_catalog
  UNION ALL SELECT kpi_key, 'TL_FY_FCvsTGT', pol_fy_fc_tgt FROM kpi_catalog
  UNION ALL SELECT kpi_key, 'TL_LY_Q4_ACTvsPFC', pol_lyq4_act_pfc FROM kpi_catalog
  UNION ALL SELECT kpi_key, 'TL_LY_Q4_ACTvsTGT', pol_lyq4_act_tgt FROM kpi_catalog),
r AS (SELECT r.*, c.*, p.s FROM report_rows r JOIN c ON r.column_name IN (c.n1, c.n2)
      JOIN p ON p.kpi_key = r.kpi_key AND p.name = c.name
      WHERE r.prompt_date = DATE '2025-09-30' AND p.s IS NOT NULL),
k AS (SELECT name, oru_key, mru_key, kpi_key, substr(min(column_key), 1, 6) || '5' AS column_key FROM r GROUP BY ALL),
v AS (SELECT name, kpi_key, comm_team, mru_key, oru_key, currency, s, max(CASE WHEN column_name = n1 THEN value END) AS v1,
        max(CASE WHEN column_name = n2 THEN value END) AS v2 FROM r GROUP BY ALL)
SELECT kpi_key, comm_team, mru_key, oru_key, data_type, currency, prompt_date, column_key, column_name, value FROM report_rows
UNION ALL
SELECT v.kpi_key, comm_team, v.mru_key, v.oru_key, 'TL', currency, DATE '2025-09-30', k.column_key, v.name,
  CASE WHEN v1 IS NULL OR v2 IS NULL THEN NULL
       WHEN v2 <> 0 THEN CASE WHEN s * (v2 - v1) <= 0 THEN 1 WHEN s * (v2 - v1) <= 0.05 * abs(v2) THEN 0 ELSE -1 END
       WHEN v1 = 0 THEN -s ELSE sign(s * v1) END
FROM v JOIN k ON v.name = k.name AND v.kpi_key = k.kpi_key AND v.oru_key IS NOT DISTINCT FROM k.oru_key
  AND v.mru_key IS NOT DISTINCT FROM k.mru_key"""
