from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerkit.jobs import plan as jobs
from ledgerkit.operators.merge import merge
from ledgerkit.plans import plan_refresh as pr
from ledgerkit.sources.tables import overwrite_partition
from tests.oracle import assert_matches

CASES = [
    (jobs.plan_normalise, jobs.PLAN_NORMALISE_SQL),
    (jobs.surrogate_key_assign, jobs.SURROGATE_KEY_ASSIGN_SQL),
    (jobs.replace_source_slice, jobs.REPLACE_SOURCE_SLICE_SQL),
    (jobs.append_aligned_rows, jobs.APPEND_ALIGNED_ROWS_SQL),
    (jobs.merge_scoped_facts, jobs.MERGE_SCOPED_FACTS_SQL),
    (jobs.forecast_blend, jobs.FORECAST_BLEND_SQL),
    (jobs.plan_refresh_load, jobs.PLAN_REFRESH_LOAD_SQL),
    (jobs.plan_upload_violations, jobs.PLAN_UPLOAD_VIOLATIONS_SQL),
    (jobs.comparable_sales_growth, jobs.COMPARABLE_SALES_GROWTH_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, job, sql, where):
    base = request.getfixturevalue(where)
    assert_matches(job(spark, base), sql, base)


def test_scoped_merge_golden(spark):
    tgt = spark.createDataFrame([(1, True, 10), (2, True, 20), (3, False, 30)], "k int, s boolean, v int")
    src = spark.createDataFrame([(1, 11), (4, 44)], "k int, v int")
    out = merge(tgt, src, ["k"], scope=F.col("s"), update={"v": F.col("src.v")},
                insert={"k": F.col("src.k"), "v": F.col("src.v"), "s": F.lit(True)}, delete_missing=True)
    assert sorted(tuple(r) for r in out.collect()) == [(1, True, 11), (3, False, 30), (4, True, 44)]


def test_merge_rejects_double_match(spark):
    tgt = spark.createDataFrame([(1, 10)], "k int, v int")
    src = spark.createDataFrame([(1, 11), (1, 12)], "k int, v int")
    with pytest.raises(Exception, match="more than one source row"):
        merge(tgt, src, ["k"], update={"v": F.col("src.v")}).collect()


def test_blend_golden(spark):
    rows = [("S", "K100", "FC", q, Decimal(v)) for q, v in [(1, 10), (2, 20), (3, 30), (4, 40)]]
    rows.append(("S", "K100", "ACT", 1, Decimal(12)))
    df = spark.createDataFrame(rows, "source string, kpi_key string, data_type string, months int, value decimal(38,6)")
    df = df.select("*", *[F.lit(None).cast("string").alias(c) for c in
                          ["oru_key", "mru_key", "sls_mkt_key", "comm_team", "currency"]],
                   F.lit(2025).alias("years"), F.lit("ITQ").alias("type"))
    # Quarter 1 is closed and comes from actuals; the working quarter is the next one.
    ctx = pr.PlanContext(year=2025, month=3, quarter=1)
    got = {(r.type, r.months): float(r.value) for r in pr.blend_actuals(df, ctx, ["K100"]).collect()}
    assert got == {("ITQ", 1): 12, ("ITQ", 2): 20, ("ITQ", 3): 30, ("ITQ", 4): 40, ("YTQ", 0): 12, ("FY", 12): 102}


def test_overwrite_partition_empty_removes_slice(spark, tmp_path):
    path = str(tmp_path / "fact")
    df = spark.createDataFrame([("A", 1, 5), ("B", 1, 6)], "source string, years int, v int")
    df.write.partitionBy("source", "years").parquet(path)
    overwrite_partition(spark.createDataFrame([], "source string, years int, v int"), path,
                        {"source": "A", "years": 1})
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("v", "source").collect()) == [(6, "B")]


def test_faulty_uploads_are_kept(spark, tmp_path):
    raw = spark.createDataFrame([(1, "2025.13", None, "no such item", None, "O1", None), (2, "2025.Q1", " pr2", None, "bu-old-7 ", "O1", 1),
                                 (3, "2025.01\n", "lc", "Sales ", "P1", "o1", 1)],
                                "line_id long, time_label string, currency string, plan_item string, business string, oru string, amount int")
    catalog = spark.createDataFrame([("SALES",), ("sales ",)], "source_kpi string")
    units = spark.createDataFrame([("MRU", "BU21"), ("MRU", "P1"), ("ORU", "O1"), ("ORU", "P1")], "unit_kind string, unit_key string")
    found = pr.upload_violations(raw, catalog, units, jobs.CONTEXT)
    assert sorted(map(tuple, found.collect()), key=str) == [
        (1, "amount", None), (1, "business", None), (1, "currency", None), (1, "time_label", "2025.13"),
        (3, "oru", "o1"), (3, "time_label", "2025.01\n")]
    kept = pr.quarantine_uploads(raw, found, str(tmp_path / "q")).collect()
    assert {r.line_id: r.failed_checks for r in kept} == {1: ["amount", "business", "currency", "time_label"], 3: ["oru", "time_label"]}


def test_growth_of_sums(spark):
    rows = spark.createDataFrame([("CS_CY", "A", 110), ("CS_LY", "A", 100), ("CS_CY", "B", 30), ("CS_LY", "C", 0), ("CS_CY", "C", 5),
                                  ("K1", "A", 7)], "kpi_key string, oru_key string, value int").selectExpr("*", "'ITM' AS type", "1 AS months")
    growth = {r.oru_key: r.growth for r in pr.comparable_growth(rows, jobs.CONTEXT).collect()}
    assert growth == {"A": pytest.approx(0.1), "B": None, "C": None, "ALL": pytest.approx(0.45)}


def test_last_quarter_opens_the_next_year():
    ctx = pr.PlanContext(year=2025, month=12, quarter=4)
    assert (ctx.working_year, ctx.working_quarter) == (2026, 1)
