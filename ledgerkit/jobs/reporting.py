"""Reporting-deck jobs over the KPI fact and the wide scenario extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators import periods, reshape
from ledgerkit.operators.rollup import Hierarchy, hierarchy_rollup
from ledgerkit.plans import reporting
from ledgerkit.sources.tables import read_table

YEAR, MONTH, QUARTER = 2025, 9, 3
SERIES = ["source", "kpi_key", "oru_key", "mru_key", "sls_mkt_key", "comm_team", "data_type",
          "currency", "years"]
PIVOT_KEYS = ["source", "kpi_key", "sls_mkt_key", "mru_key", "oru_key", "comm_team", "currency"]
# Scenario values and the report columns they become.
SCENARIO_COLUMNS = {"ACT": "act", "TGT": "tgt", "FC": "fc", "PFC": "pfc"}
# Sales markets shown one by one in the market totals.
CHOSEN_MARKETS = [f"SM{i:02d}" for i in range(1, 11)]
# Cost-report measures: name -> KPI codes summed into it.
COST_MEASURES = {
    "net_sales": ["K100"], "gross_sales": ["K101"], "discounts": ["K102"],
    "cogs_purchases": ["K112"], "opex": ["K121", "K131", "K201"],
    "freight_energy": ["K180", "K181"], "provisions": ["K190", "K191"],
    "all_costs": ["K112", "K121", "K131", "K180", "K181", "K201"],
}
# Cost KPIs counted as actual costs in the conditional measures.
ACTUAL_COST_KPIS = ["K112", "K121", "K131", "K180", "K181", "K201"]
# Carve-out units: synthetic unit, source unit, multiplier.
CARVE_OUTS = [("CARVE_4410", "OS22385", 1), ("CARVE_4410", "OS27155", 1),
              ("OR4410_EX", "OR4410", 1), ("OR4410_EX", "OS22385", -1), ("OR4410_EX", "OS27155", -1)]
# Growth-deck versions and their scenarios.
GROWTH_VERSIONS = {"A2025": "TGT", "Actual2024": "ACT", "Actual2025": "ACT", "FC2025007": "FC"}


def _kpi(spark, base_dir):
    return read_table(spark, base_dir, "kpi_entries")


def kpi_pivot_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scenario columns for the reporting month, one per listed scenario."""
    kpi = _kpi(spark, base_dir).filter((F.col("years") == YEAR) & (F.col("months") == MONTH)
                                       & (F.col("type") == "ITM"))
    return reshape.pivot(kpi, PIVOT_KEYS, "data_type", "value", SCENARIO_COLUMNS)


def unpivot_wide_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twelve month columns of the wide extract as rows, empty cells dropped."""
    wide = read_table(spark, base_dir, "wide_kpis")
    return reshape.unpivot(wide, ["row_id"], reporting.MONTH_COLUMNS, "period", "value")


def _rollup_input(spark, base_dir):
    kpi = _kpi(spark, base_dir).filter((F.col("years") == YEAR) & (F.col("type") == "ITM")
                                       & (F.col("currency") == "EUR"))
    return kpi, read_table(spark, base_dir, "units")


def kpi_rollup_eight_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI values at every pair of organisation and product levels except the total."""
    kpi, units = _rollup_input(spark, base_dir)
    kpi = kpi.filter(F.col("value").isNotNull() & (F.col("value") != 0))
    rows = reporting.attach_levels(kpi, units)
    org = Hierarchy("org", [("lvl03", "oru_lvl03"), ("lvl04", "oru_lvl04")], root="ORU_ROOT")
    prod = Hierarchy("prod", [("lvl03", "mru_lvl03"), ("lvl04", "mru_lvl04")], root="MRU_ROOT")
    return hierarchy_rollup(rows, [org, prod], ["kpi_key", "data_type", "months"], "value")


def financials_rollup_guarded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty grouping sets over product and sales-organisation levels, dropping groups
    whose active organisation level is NULL or blank."""
    kpi, units = _rollup_input(spark, base_dir)
    late_actual = (F.col("data_type") == "ACT") & (F.col("months") > MONTH)
    kpi = kpi.filter(~F.coalesce(late_actual, F.lit(False)))
    rows = reporting.attach_levels(kpi, units).withColumn(
        "team", F.concat(F.col("sls_mkt_key"), F.lit("_"), F.col("comm_team")))
    org_levels = [("lvl03", "oru_lvl03"), ("lvl04", "oru_lvl04"), ("oru_key", "oru_key"),
                  ("sls_mkt_key", "sls_mkt_key"), ("comm_team", "comm_team"), ("TEAM", "team")]
    org = Hierarchy("org", org_levels, root="ORU_ROOT", guard=[n for n, _ in org_levels])
    prod = Hierarchy("prod", [("lvl03", "mru_lvl03"), ("lvl04", "mru_lvl04")], root="MRU_ROOT")
    return hierarchy_rollup(rows, [prod, org], ["data_type", "kpi_key"], "value").select(
        "org_level", "org_label", "prod_level", "prod_label", "data_type", "kpi_key", "value")


def conditional_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight overlapping conditional measures per market and year, in one pass."""
    kpi = _kpi(spark, base_dir).filter(F.col("type") == "ITM")
    dt, k, cur = F.col("data_type"), F.col("kpi_key"), F.col("currency")
    rules = {
        "act_sales": (dt == "ACT") & (k == "K100"),
        "tgt_sales": (dt == "TGT") & (k == "K100"),
        "fc_sales": (dt == "FC") & (k == "K100"),
        "act_costs": (dt == "ACT") & k.isin(ACTUAL_COST_KPIS),
        "act_eur": (dt == "ACT") & (cur == "EUR"),
        "act_usd": (dt == "ACT") & (cur == "USD"),
        "act_lc": (dt == "ACT") & (cur == "LC"),
        "all_values": F.lit(True),
    }
    rules = {n: F.coalesce(c, F.lit(False)) for n, c in rules.items()}
    return reshape.conditional_sums(kpi, ["oru_key", "years"], "value", rules)


def _actual_eur_2025(spark, base_dir):
    return _kpi(spark, base_dir).filter((F.col("years") == YEAR) & (F.col("data_type") == "ACT")
                                        & (F.col("type") == "ITM") & (F.col("currency") == "EUR"))


def market_level_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals per chosen market plus a grand total over all rows."""
    kpi = _actual_eur_2025(spark, base_dir)
    return reshape.level_totals(kpi, ["kpi_key"], "sls_mkt_key", "ALL", ["kpi_key"], "value",
                                detail_filter=F.col("sls_mkt_key").isin(CHOSEN_MARKETS))


def cost_measures_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales and cost measures at market and total level as long rounded rows."""
    kpi = _actual_eur_2025(spark, base_dir)
    fine = kpi.groupBy("sls_mkt_key", "months", "kpi_key").agg(
        F.sum(F.coalesce("value", F.lit(0))).alias("value"))
    rules = {n: F.col("kpi_key").isin(codes) for n, codes in COST_MEASURES.items()}
    market = reshape.conditional_sums(fine.filter(F.col("sls_mkt_key").isNotNull()),
                                      ["sls_mkt_key", "months"], "value", rules) \
        .withColumn("level", F.lit("MARKET"))
    total = reshape.conditional_sums(fine, ["months"], "value", rules) \
        .withColumns({"level": F.lit("TOTAL"), "sls_mkt_key": F.lit("ALL")})
    both = market.unionByName(total)
    long = reshape.unpivot(both, ["level", "sls_mkt_key", "months"], {n: n for n in COST_MEASURES},
                           "measure", "value", keep_nulls=True)
    return long.withColumn("value", F.round("value", 6).cast("decimal(38,6)"))


def period_to_date_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """YTD and YTQ rows per series up to the reporting month and quarter (period 0)."""
    out = periods.to_date_totals(_kpi(spark, base_dir), SERIES, MONTH, QUARTER)
    return out.select(*SERIES, "type", "months", "value")


def quarter_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """ITQ, YTQ and FY rows derived from quarter rows per series."""
    out = periods.quarter_rollups(_kpi(spark, base_dir), SERIES, QUARTER)
    return out.select(*SERIES, "type", "months", "value")


def carve_out_mapping(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(CARVE_OUTS, "to_unit string, from_unit string, multiplier int")


def signed_unit_remap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Synthetic organisation units as signed sums of existing ones."""
    keys = ["source", "kpi_key", "mru_key", "sls_mkt_key", "comm_team", "data_type", "type",
            "years", "months", "currency"]
    out = periods.signed_remap(_kpi(spark, base_dir), carve_out_mapping(spark), "oru_key", keys)
    return out.select("oru_key", *keys, "value")


def growth_deck_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide growth extract as long period rows for the deck, by selection only."""
    return reporting.growth_rows(read_table(spark, base_dir, "wide_kpis"), YEAR, GROWTH_VERSIONS)


def forecast_accuracy_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly forecast accuracy per market and its rank within the quarter."""
    pairs = reporting.quarter_actuals_forecasts(read_table(spark, base_dir, "wide_kpis"), YEAR)
    return reporting.forecast_accuracy(pairs, YEAR)


def actual_forecast_lag_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each quarter's actual with the forecast made for it (NULL when none)."""
    pairs = reporting.quarter_actuals_forecasts(read_table(spark, base_dir, "wide_kpis"), YEAR)
    return pairs.filter(F.col("actual").isNotNull()).select("oru", "mru", "quarter", "actual", "forecast")


def traffic_light_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven comparisons per market, product and KPI scored 1, 0 or -1."""
    comps = reporting.light_comparisons(YEAR, MONTH, QUARTER)
    kpi = _kpi(spark, base_dir).filter(F.col("currency") == "EUR")
    pol = reporting.polarity_long(read_table(spark, base_dir, "kpi_catalog"), list(comps))
    return reporting.traffic_lights(kpi, pol, comps)


_SERIES_SQL = ", ".join(SERIES)

KPI_PIVOT_REPORT_SQL = f"""
SELECT {", ".join(PIVOT_KEYS)},
  MAX(CASE WHEN data_type = 'ACT' THEN value END) AS act, MAX(CASE WHEN data_type = 'TGT' THEN value END) AS tgt,
  MAX(CASE WHEN data_type = 'FC' THEN value END) AS fc, MAX(CASE WHEN data_type = 'PFC' THEN value END) AS pfc
FROM kpi_entries WHERE years = 2025 AND months = 9 AND type = 'ITM'
GROUP BY ALL"""

UNPIVOT_WIDE_PERIODS_SQL = "\nUNION ALL\n".join(
    f"SELECT row_id, {m} AS period, p{m:02d} AS value FROM wide_kpis WHERE p{m:02d} IS NOT NULL"
    for m in range(1, 13))

_LEVELS_SQL = """
SELECT k.*, o.lvl03 AS o3, o.lvl04 AS o4, m.lvl03 AS m3, m.lvl04 AS m4
FROM kpi_entries k
JOIN units o ON o.unit_kind = 'ORU' AND o.unit_key = k.oru_key
JOIN units m ON m.unit_kind = 'MRU' AND m.unit_key = k.mru_key
WHERE k.years = 2025 AND k.type = 'ITM' AND k.currency = 'EUR'"""

KPI_ROLLUP_EIGHT_SETS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{ol}' AS org_level, {oe} AS org_label, '{pl}' AS prod_level, {pe} AS prod_label, "
    f"kpi_key, data_type, months, SUM(value) AS value FROM ({_LEVELS_SQL}) x "
    f"WHERE value IS NOT NULL AND value <> 0 GROUP BY {oe}, {pe}, kpi_key, data_type, months"
    for ol, oe in [("lvl03", "o3"), ("lvl04", "o4"), ("ALL", "'ORU_ROOT'")]
    for pl, pe in [("lvl03", "m3"), ("lvl04", "m4"), ("ALL", "'MRU_ROOT'")]
    if not (ol == "ALL" and pl == "ALL"))

_ORG20 = [("lvl03", "o3"), ("lvl04", "o4"), ("oru_key", "oru_key"), ("sls_mkt_key", "sls_mkt_key"),
          ("comm_team", "comm_team"), ("TEAM", "(sls_mkt_key || '_' || comm_team)"), ("ALL", "'ORU_ROOT'")]

FINANCIALS_ROLLUP_GUARDED_SQL = "\nUNION ALL\n".join(
    f"SELECT '{ol}' AS org_level, {oe} AS org_label, '{pl}' AS prod_level, {pe} AS prod_label, "
    f"data_type, kpi_key, SUM(value) AS value FROM ({_LEVELS_SQL}) x "
    f"WHERE NOT (data_type = 'ACT' AND months > 9) IS TRUE "
    f"{'' if ol == 'ALL' else f'AND length(trim({oe})) > 0 '}"
    f"GROUP BY {oe}, {pe}, data_type, kpi_key"
    for ol, oe in _ORG20
    for pl, pe in [("lvl03", "m3"), ("lvl04", "m4"), ("ALL", "'MRU_ROOT'")]
    if not (ol == "ALL" and pl == "ALL"))

CONDITIONAL_MEASURES_SQL = """
SELECT oru_key, years,
  SUM(CASE WHEN data_type = 'ACT' AND kpi_key = 'K100' THEN COALESCE(value, 0) ELSE 0 END) AS act_sales,
  SUM(CASE WHEN data_type = 'TGT' AND kpi_key = 'K100' THEN COALESCE(value, 0) ELSE 0 END) AS tgt_sales,
  SUM(CASE WHEN data_type = 'FC' AND kpi_key = 'K100' THEN COALESCE(value, 0) ELSE 0 END) AS fc_sales,
  SUM(CASE WHEN data_type = 'ACT' AND kpi_key IN ('K112','K121','K131','K180','K181','K201') THEN COALESCE(value, 0) ELSE 0 END) AS act_costs,
  SUM(CASE WHEN data_type = 'ACT' AND currency = 'EUR' THEN COALESCE(value, 0) ELSE 0 END) AS act_eur,
  SUM(CASE WHEN data_type = 'ACT' AND currency = 'USD' THEN COALESCE(value, 0) ELSE 0 END) AS act_usd,
  SUM(CASE WHEN data_type = 'ACT' AND currency = 'LC' THEN COALESCE(value, 0) ELSE 0 END) AS act_lc,
  SUM(COALESCE(value, 0)) AS all_values
FROM kpi_entries WHERE type = 'ITM' GROUP BY oru_key, years"""

_ACT_EUR = "FROM kpi_entries WHERE years = 2025 AND data_type = 'ACT' AND type = 'ITM' AND currency = 'EUR'"

MARKET_LEVEL_TOTALS_SQL = f"""
SELECT 'MARKET' AS level, sls_mkt_key, kpi_key, SUM(value) AS value {_ACT_EUR}
  AND sls_mkt_key IN ({", ".join(repr(m) for m in CHOSEN_MARKETS)}) GROUP BY sls_mkt_key, kpi_key
UNION ALL
SELECT 'TOTAL', 'ALL', kpi_key, SUM(value) {_ACT_EUR} GROUP BY kpi_key"""

_MEASURE_SUMS = ", ".join(
    f"SUM(CASE WHEN kpi_key IN ({', '.join(repr(c) for c in codes)}) THEN COALESCE(value, 0) ELSE 0 END) AS {n}"
    for n, codes in COST_MEASURES.items())

COST_MEASURES_LONG_SQL = f"""
WITH g AS (
  SELECT 'MARKET' AS level, sls_mkt_key, months, {_MEASURE_SUMS} {_ACT_EUR} AND sls_mkt_key IS NOT NULL
  GROUP BY sls_mkt_key, months
  UNION ALL
  SELECT 'TOTAL', 'ALL', months, {_MEASURE_SUMS} {_ACT_EUR} GROUP BY months)
SELECT level, sls_mkt_key, months, measure, CAST(round(value, 6) AS DECIMAL(38,6)) AS value
FROM g UNPIVOT INCLUDE NULLS (value FOR measure IN ({", ".join(COST_MEASURES)}))"""

PERIOD_TO_DATE_TOTALS_SQL = f"""
SELECT {_SERIES_SQL}, 'YTD' AS type, 0 AS months, SUM(value) AS value FROM kpi_entries
WHERE type = 'ITM' AND months BETWEEN 1 AND 9 GROUP BY ALL
UNION ALL
SELECT {_SERIES_SQL}, 'YTQ', 0, SUM(value) FROM kpi_entries
WHERE type = 'ITQ' AND months BETWEEN 1 AND 3 GROUP BY ALL"""

QUARTER_FANOUT_SQL = f"""
WITH q AS (SELECT * FROM kpi_entries WHERE type = 'ITQ' AND months BETWEEN 1 AND 4)
SELECT {_SERIES_SQL}, 'ITQ' AS type, months, SUM(value) AS value FROM q GROUP BY ALL
UNION ALL
SELECT {_SERIES_SQL}, 'YTQ', 0, SUM(value) FROM q WHERE months <= 3 GROUP BY ALL
UNION ALL
SELECT {_SERIES_SQL}, 'FY', 12, SUM(value) FROM q GROUP BY ALL"""

SIGNED_UNIT_REMAP_SQL = """
WITH m(to_unit, from_unit, multiplier) AS (VALUES ('CARVE_4410', 'OS22385', 1), ('CARVE_4410', 'OS27155', 1),
  ('OR4410_EX', 'OR4410', 1), ('OR4410_EX', 'OS22385', -1), ('OR4410_EX', 'OS27155', -1))
SELECT m.to_unit AS oru_key, source, kpi_key, mru_key, sls_mkt_key, comm_team, data_type, type, years, months,
  currency, CAST(SUM(multiplier * value) AS DECIMAL(38,6)) AS value
FROM kpi_entries k JOIN m ON k.oru_key = m.from_unit
GROUP BY ALL"""

_GROWTH_BASE = """
SELECT *, COALESCE(technology, 'TOTAL') AS tech,
  CASE query WHEN 'A2025' THEN 'TGT' WHEN 'FC2025007' THEN 'FC' ELSE 'ACT' END AS dt,
  CAST(regexp_extract(query, '[0-9]{4}') AS INTEGER) AS yr
FROM wide_kpis WHERE query IN ('A2025', 'Actual2024', 'Actual2025', 'FC2025007')"""

GROWTH_DECK_LOAD_SQL = "\nUNION ALL\n".join(
    [f"SELECT system, tech AS technology, oru, mru, dt AS data_type, yr AS years, '{t}' AS type_period, "
     f"{m} AS period, p{m:02d} AS value FROM ({_GROWTH_BASE}) g WHERE type_data = '{t}' AND p{m:02d} IS NOT NULL"
     for t in ("ITM", "YTD") for m in range(1, 13)]
    + ["SELECT system, tech, oru, mru, dt, yr, 'FY', 12, p12 FROM (" + _GROWTH_BASE
       + ") g WHERE type_data = 'YTD' AND p12 IS NOT NULL"]
    + [f"SELECT system, tech, oru, mru, dt, yr, 'YTQ', {q}, p{3 * q:02d} FROM ({_GROWTH_BASE}) g "
       f"WHERE type_data = 'YTD' AND p{3 * q:02d} IS NOT NULL" for q in range(1, 5)])

_QUARTER_PAIRS_SQL = """
WITH c AS (
  SELECT oru, mru, query, q.quarter,
    CASE q.quarter WHEN 1 THEN p03 WHEN 2 THEN p06 WHEN 3 THEN p09 ELSE p12 END AS v
  FROM wide_kpis CROSS JOIN (VALUES (1), (2), (3), (4)) AS q(quarter)
  WHERE type_data = 'ITM' AND technology IS NULL),
p AS (
  SELECT oru, mru, quarter,
    SUM(CASE WHEN query = 'Actual2025' THEN v END) AS actual,
    SUM(CASE WHEN (query = 'FC2025001' AND quarter = 1) OR (query = 'FC2025004' AND quarter = 2)
              OR (query = 'FC2025007' AND quarter = 3) OR (query = 'FC2025010' AND quarter = 4) THEN v END) AS forecast
  FROM c WHERE query IN ('Actual2025', 'FC2025001', 'FC2025004', 'FC2025007', 'FC2025010')
  GROUP BY oru, mru, quarter)"""

FORECAST_ACCURACY_RANKED_SQL = _QUARTER_PAIRS_SQL + """,
a AS (
  SELECT oru, quarter,
    1.0 - CAST(SUM(abs(actual - forecast)) AS DOUBLE) / NULLIF(CAST(SUM(forecast) AS DOUBLE), 0.0) AS accuracy
  FROM p WHERE actual IS NOT NULL AND forecast IS NOT NULL GROUP BY oru, quarter)
SELECT oru, 2025 AS years, quarter, accuracy,
  CAST(RANK() OVER (PARTITION BY quarter ORDER BY accuracy DESC NULLS LAST) AS INTEGER) AS accuracy_rank
FROM a"""

ACTUAL_FORECAST_LAG_PAIR_SQL = _QUARTER_PAIRS_SQL + """
SELECT oru, mru, quarter, actual, forecast FROM p WHERE actual IS NOT NULL"""

_LIGHT_SIDES = """
WITH t(data_type, type, years, months, comparison, side) AS (VALUES
  ('ACT', 'ITM', 2025, 9, 'm_act_fc', 1), ('FC', 'ITM', 2025, 9, 'm_act_fc', 2),
  ('ACT', 'ITQ', 2025, 3, 'q_act_pfc', 1), ('FC', 'ITQ', 2025, 3, 'q_act_pfc', 2),
  ('ACT', 'ITQ', 2025, 3, 'q_act_tgt', 1), ('TGT', 'ITQ', 2025, 3, 'q_act_tgt', 2),
  ('ACT', 'YTD', 2025, 0, 'ytd_act_tgt', 1), ('TGT', 'YTQ', 2025, 0, 'ytd_act_tgt', 2),
  ('FC', 'FY', 2025, 12, 'fy_fc_tgt', 1), ('TGT', 'FY', 2025, 12, 'fy_fc_tgt', 2),
  ('ACT', 'ITQ', 2024, 4, 'lyq4_act_pfc', 1), ('FC', 'ITQ', 2024, 4, 'lyq4_act_pfc', 2),
  ('ACT', 'ITQ', 2024, 4, 'lyq4_act_tgt', 1), ('TGT', 'ITQ', 2024, 4, 'lyq4_act_tgt', 2)),
s AS (
  SELECT k.oru_key, k.mru_key, k.kpi_key, t.comparison,
    SUM(CASE WHEN side = 1 THEN value END) AS v1, SUM(CASE WHEN side = 2 THEN value END) AS v2
  FROM kpi_entries k JOIN t USING (data_type, type, years, months)
  WHERE k.currency = 'EUR' GROUP BY ALL),
p AS (
  SELECT kpi_key, comparison, s FROM kpi_catalog
  UNPIVOT (s FOR comparison IN (pol_m_act_fc AS 'm_act_fc', pol_q_act_pfc AS 'q_act_pfc',
    pol_q_act_tgt AS 'q_act_tgt', pol_ytd_act_tgt AS 'ytd_act_tgt', pol_fy_fc_tgt AS 'fy_fc_tgt',
    pol_lyq4_act_pfc AS 'lyq4_act_pfc', pol_lyq4_act_tgt AS 'lyq4_act_tgt')))"""

TRAFFIC_LIGHT_SCORING_SQL = _LIGHT_SIDES + """
SELECT s.oru_key, s.mru_key, s.kpi_key, s.comparison, v1, v2,
  CAST(CASE WHEN v1 IS NULL OR v2 IS NULL THEN NULL
    WHEN v2 <> 0 THEN CASE WHEN p.s * (v2 - v1) / abs(v2) <= 0 THEN 1
                           WHEN p.s * (v2 - v1) / abs(v2) <= 0.05 THEN 0 ELSE -1 END
    WHEN p.s * v1 > 0 THEN 1 WHEN p.s * v1 < 0 THEN -1 ELSE -p.s END AS INTEGER) AS score
FROM s JOIN p ON s.kpi_key = p.kpi_key AND s.comparison = p.comparison"""


def forecast_accuracy_kpi_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast accuracy and its rank as long KPI rows for the reporting deck."""
    return reporting.accuracy_kpi_rows(forecast_accuracy_ranked(spark, base_dir))


def traffic_light_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic-light scores as a report view: one row per market, product and KPI and
    one column per comparison (NULL when not scored)."""
    scores = traffic_light_scoring(spark, base_dir)
    comps = list(reporting.light_comparisons(YEAR, MONTH, QUARTER))
    return reshape.pivot(scores, ["oru_key", "mru_key", "kpi_key"], "comparison", "score",
                         {c: c for c in comps})


FORECAST_ACCURACY_KPI_ROWS_SQL = f"""
WITH r AS ({FORECAST_ACCURACY_RANKED_SQL})
SELECT oru, years, quarter, 'FC_ACCURACY' AS kpi_key, accuracy AS value FROM r
UNION ALL
SELECT oru, years, quarter, 'FC_ACCURACY_RANK', CAST(accuracy_rank AS DOUBLE) FROM r"""

TRAFFIC_LIGHT_PIVOT_SQL = f"""
WITH s AS ({TRAFFIC_LIGHT_SCORING_SQL})
SELECT oru_key, mru_key, kpi_key,
""" + ",\n".join(f"  MAX(CASE WHEN comparison = '{c}' THEN score END) AS {c}"
                 for c in ["m_act_fc", "q_act_pfc", "q_act_tgt", "ytd_act_tgt", "fy_fc_tgt", "lyq4_act_pfc",
                           "lyq4_act_tgt"]) + """
FROM s GROUP BY oru_key, mru_key, kpi_key"""
