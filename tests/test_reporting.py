from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerkit.jobs import reporting as jobs
from ledgerkit.plans.reporting import light_score
from tests.oracle import assert_matches

CASES = [
    (jobs.kpi_pivot_report, jobs.KPI_PIVOT_REPORT_SQL),
    (jobs.unpivot_wide_periods, jobs.UNPIVOT_WIDE_PERIODS_SQL),
    (jobs.kpi_rollup_eight_sets, jobs.KPI_ROLLUP_EIGHT_SETS_SQL),
    (jobs.financials_rollup_guarded, jobs.FINANCIALS_ROLLUP_GUARDED_SQL),
    (jobs.conditional_measures, jobs.CONDITIONAL_MEASURES_SQL),
    (jobs.market_level_totals, jobs.MARKET_LEVEL_TOTALS_SQL),
    (jobs.cost_measures_long, jobs.COST_MEASURES_LONG_SQL),
    (jobs.period_to_date_totals, jobs.PERIOD_TO_DATE_TOTALS_SQL),
    (jobs.quarter_fanout, jobs.QUARTER_FANOUT_SQL),
    (jobs.signed_unit_remap, jobs.SIGNED_UNIT_REMAP_SQL),
    (jobs.growth_deck_load, jobs.GROWTH_DECK_LOAD_SQL),
    (jobs.forecast_accuracy_ranked, jobs.FORECAST_ACCURACY_RANKED_SQL),
    (jobs.actual_forecast_lag_pair, jobs.ACTUAL_FORECAST_LAG_PAIR_SQL),
    (jobs.traffic_light_scoring, jobs.TRAFFIC_LIGHT_SCORING_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, job, sql, where):
    base = request.getfixturevalue(where)
    assert_matches(job(spark, base), sql, base)


@pytest.mark.parametrize("v1, v2, s, score", [
    (100, 100, 1, 1), (95, 100, 1, 0), (94, 100, 1, -1), (105, 100, -1, 0), (106, 100, -1, -1),
    (-105, -100, 1, 0), (-90, -100, 1, 1), (5, 0, 1, 1), (-5, 0, 1, -1), (0, 0, 1, -1), (0, 0, -1, 1),
    (None, 100, 1, None),
])
def test_light_score_golden(spark, v1, v2, s, score):
    df = spark.createDataFrame([(None if v1 is None else Decimal(v1), Decimal(v2), s)],
                               "v1 decimal(38,6), v2 decimal(38,6), s int")
    assert df.select(light_score(F.col("v1"), F.col("v2"), F.col("s")).alias("x")).first().x == score


@pytest.mark.parametrize("job, sql", [
    (jobs.forecast_accuracy_kpi_rows, jobs.FORECAST_ACCURACY_KPI_ROWS_SQL),
    (jobs.traffic_light_pivot, jobs.TRAFFIC_LIGHT_PIVOT_SQL),
], ids=["forecast_accuracy_kpi_rows", "traffic_light_pivot"])
def test_added_views_match_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sql, sf001)


def test_light_column_key(spark):
    from ledgerkit.plans.reporting import light_column_key
    df = spark.createDataFrame([("O", "1000450"), ("O", "1000460"), ("P", "2000010")], "o string, column_key string")
    got = {(r.o, r.k) for r in df.select("o", light_column_key(["o"]).alias("k")).collect()}
    assert got == {("O", "1000455"), ("P", "2000015")}


def test_concat_skip_nulls(spark):
    from ledgerkit.functions.text import concat_skip_nulls
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    assert df.select(concat_skip_nulls("x", "y", "z").alias("v")).first().v == "ac"


def test_signed_remap_keeps_the_fact_in_place(spark, sf001):
    plan = jobs.signed_unit_remap(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
