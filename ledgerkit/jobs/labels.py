"""Label parsing, recoding and calendar jobs: row-wise column expressions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.periods import parse_period, parse_scenario, reporting_context, version_styles
from ledgerkit.functions.text import recode
from ledgerkit.sources.tables import read_table

# Currency codes of plan uploads and their kinds.
CURRENCY_KINDS = {"EUR": "BASE", "LC": "LOCAL", "PR1": "PLAN_RATE", "PR2": "PLAN_RATE",
                  "PR3": "PLAN_RATE"}
# Retired business codes and the units that replace them.
RETIRED_UNITS = {"BU-OLD-7": "BU21", "BU-OLD-9": "BU23"}


def parse_period_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan time labels parsed into year, period and period type."""
    plan = read_table(spark, base_dir, "plan_lines")
    p = parse_period("time_label")
    return plan.select("line_id", p.year.alias("year"), p.period.alias("period"),
                       p.type_period.alias("type_period"))


def parse_scenario_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide-extract version labels parsed into scenario, year and forecast quarter."""
    wide = read_table(spark, base_dir, "wide_kpis")
    s = parse_scenario("query")
    return wide.select("row_id", s.scenario.alias("scenario"), s.year.alias("year"),
                       s.fc_quarter.alias("fc_quarter"))


def reporting_calendar_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reporting context (quarter, next month/year/quarter, rate slot) per loaded month."""
    kpi = read_table(spark, base_dir, "kpi_entries")
    months = (kpi.filter((F.col("type") == "ITM") & F.col("months").between(1, 12))
              .select("years", "months").distinct())
    ctx = reporting_context("years", "months")
    return months.select("years", "months", ctx.quarter.alias("quarter"),
                         ctx.next_year.alias("next_year"), ctx.next_month.alias("next_month"),
                         ctx.next_quarter.alias("next_quarter"), ctx.rate_slot.alias("rate_slot"))


def code_recode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan currency codes to currency kinds; retired business codes to current units."""
    plan = read_table(spark, base_dir, "plan_lines")
    return plan.select(
        "line_id",
        recode(F.upper(F.trim("currency")), CURRENCY_KINDS).alias("currency_kind"),
        recode("business", RETIRED_UNITS, keep_unmatched=True).alias("unit"))


def forecast_version_rewrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version label of the wide extract and of the deck in all label styles, so that rows of
    the two can be matched."""
    extract = read_table(spark, base_dir, "wide_kpis").select(
        F.lit("EXTRACT").alias("origin"), F.col("query").alias("label"), F.lit(None).cast("int").alias("years")).distinct()
    deck = read_table(spark, base_dir, "deck_rows").select(
        F.lit("DECK").alias("origin"), F.col("data_type").alias("label"), "years").distinct()
    return (extract.select("*", version_styles("label", "extract").alias("_v"))
            .union(deck.select("*", version_styles("label", "deck", "years").alias("_v"))).select("origin", "label", "years", "_v.*"))


PARSE_PERIOD_LABELS_SQL = """
SELECT line_id,
  CASE WHEN ok THEN CAST(substr(time_label, 1, 4) AS INTEGER) END AS year,
  CASE WHEN NOT ok THEN NULL WHEN sfx = 'TOTAL' THEN 12 WHEN sfx LIKE 'Q%' THEN CAST(substr(sfx, 2) AS INTEGER)
       ELSE CAST(sfx AS INTEGER) END AS period,
  CASE WHEN NOT ok THEN NULL WHEN sfx = 'TOTAL' THEN 'FY' WHEN sfx LIKE 'Q%' THEN 'ITQ' ELSE 'ITM' END AS type_period
FROM (SELECT line_id, time_label, substr(time_label, 6) AS sfx,
        COALESCE(regexp_full_match(time_label, '[0-9]{4}\\.(TOTAL|Q[1-4]|0[1-9]|1[0-2])'), FALSE) AS ok
      FROM plan_lines)"""

PARSE_SCENARIO_LABELS_SQL = """
SELECT row_id,
  CASE WHEN a THEN 'ACT' WHEN t THEN 'TGT' WHEN f THEN 'FC' END AS scenario,
  CAST(CASE WHEN a THEN substr(query, 7, 4) WHEN t THEN substr(query, 2, 4) WHEN f THEN substr(query, 3, 4) END AS INTEGER) AS year,
  CASE WHEN f THEN CAST((CAST(substr(query, 7, 3) AS INTEGER) - 1) / 3 + 1 AS INTEGER) END AS fc_quarter
FROM (SELECT row_id, query,
        COALESCE(regexp_full_match(query, 'Actual[0-9]{4}'), FALSE) AS a,
        COALESCE(regexp_full_match(query, 'A[0-9]{4}'), FALSE) AS t,
        COALESCE(regexp_full_match(query, 'FC[0-9]{4}(001|004|007|010)'), FALSE) AS f
      FROM wide_kpis)"""

REPORTING_CALENDAR_CONTEXT_SQL = """
SELECT years, months, CAST(ceil(months / 3) AS INTEGER) AS quarter,
  CASE WHEN months = 12 THEN years + 1 ELSE years END AS next_year,
  months % 12 + 1 AS next_month,
  CAST(ceil(months / 3) AS INTEGER) % 4 + 1 AS next_quarter,
  CASE WHEN years % 3 = 0 THEN 3 ELSE years % 3 END AS rate_slot
FROM (SELECT DISTINCT years, months FROM kpi_entries WHERE type = 'ITM' AND months BETWEEN 1 AND 12)"""

CODE_RECODE_SQL = """
SELECT line_id,
  CASE upper(trim(currency)) WHEN 'EUR' THEN 'BASE' WHEN 'LC' THEN 'LOCAL'
       WHEN 'PR1' THEN 'PLAN_RATE' WHEN 'PR2' THEN 'PLAN_RATE' WHEN 'PR3' THEN 'PLAN_RATE' END AS currency_kind,
  CASE business WHEN 'BU-OLD-7' THEN 'BU21' WHEN 'BU-OLD-9' THEN 'BU23' ELSE business END AS unit
FROM plan_lines"""

FORECAST_VERSION_REWRITE_SQL = r"""
WITH l AS (
  SELECT DISTINCT 'EXTRACT' AS origin, query AS label, CAST(NULL AS INTEGER) AS years FROM wide_kpis
  UNION ALL SELECT DISTINCT 'DECK', data_type, years FROM deck_rows),
k AS (
  SELECT *, CASE
      WHEN origin = 'EXTRACT' AND regexp_full_match(label, 'Actual[1-9][0-9]{3}') THEN 'Actual'
      WHEN origin = 'EXTRACT' AND regexp_full_match(label, 'A[1-9][0-9]{3}') THEN 'AOP'
      WHEN origin = 'EXTRACT' AND regexp_full_match(label, 'FC[1-9][0-9]{3}(00[1-9]|01[0-2])') THEN 'FC'
      WHEN origin = 'DECK' AND label IN ('Actual', 'AOP') AND years BETWEEN 1000 AND 9999 THEN label
      WHEN origin = 'DECK' AND regexp_full_match(label, 'RoFo\((00[1-9]|01[0-2])\)[1-9][0-9]{3}') THEN 'FC' END AS kind
  FROM l),
v AS (
  SELECT *, CASE WHEN kind IS NULL THEN NULL WHEN origin = 'DECK' AND kind <> 'FC' THEN years
      WHEN origin = 'DECK' THEN CAST(right(label, 4) AS INTEGER)
      ELSE CAST(substr(regexp_extract(label, '[0-9]+'), 1, 4) AS INTEGER) END AS y,
    CASE WHEN kind = 'FC' AND origin = 'DECK' THEN substr(label, 6, 3) WHEN kind = 'FC' THEN right(label, 3) END AS m
  FROM k)
SELECT origin, label, years, y AS version_year,
  CASE kind WHEN 'Actual' THEN 'Actual' || y WHEN 'AOP' THEN 'A' || y WHEN 'FC' THEN 'FC' || y || m END AS extract_label,
  CASE WHEN kind = 'FC' THEN 'RoFo(' || m || ')' || y ELSE kind END AS deck_label,
  CASE WHEN kind = 'FC' THEN 'FC ' || right(m, 2) ELSE kind END AS short_label
FROM v"""
