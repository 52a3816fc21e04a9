"""Writes: logged loads, audited staging, sheet tables, deck and report sinks, review
copies and backups."""

from pyspark.sql import functions as F

from ledgerkit.jobs import plan, reporting
from ledgerkit.plans import plan_refresh as pr
from ledgerkit.plans import reporting as rp
from ledgerkit.plans.runlog import logged_write
from ledgerkit.sources import workbooks as wb
from ledgerkit.sources.tables import read_table, swap_in


def test_logged_write(spark, tmp_path):
    target = str(tmp_path / "t")

    def write():
        spark.range(5).write.parquet(target)
        return target
    row = logged_write(spark, "job", "step", write).first()
    assert row.rows == 5 and row.duration.count(":") == 2


def test_sheet_tables_round_trip(spark, sf001, tmp_path):
    files = read_table(spark, sf001, "landed_files").filter(wb.is_workbook())
    rows = wb.sheet_rows(wb.parse_workbooks(wb.latest_versions(files)))
    root = str(tmp_path / "sheets")
    wb.write_sheet_tables(rows, root)
    name = rows.select("table_name").first().table_name
    wide = wb.read_sheet_table(spark, root, name)
    assert wide.count() == rows.filter(F.col("table_name") == name).select("file_stem", "row_no").distinct().count()
    assert "ID_COL" in wide.columns and "FILENAME" in wide.columns


def test_publish_growth_rows_keeps_other_years(spark, sf001, tmp_path):
    deck = str(tmp_path / "deck")
    rows = reporting.growth_deck_load(spark, sf001)
    rows.write.partitionBy("years").parquet(deck)
    before = spark.read.parquet(deck).filter("years <> 2025").count()
    rp.publish_growth_rows(rows.filter("years = 2025").limit(3), deck, 2025)
    after = spark.read.parquet(deck)
    assert after.filter("years = 2025").count() == 3 and after.filter("years <> 2025").count() == before


def test_append_scores(spark, sf001, tmp_path):
    path = str(tmp_path / "report")
    scores = reporting.traffic_light_scoring(spark, sf001)
    rp.append_scores(scores, path, "run-1")
    rp.append_scores(scores, path, "run-2")
    assert spark.read.parquet(path).groupBy("run_id").count().count() == 2


def test_plan_upload_checks_and_slice_publish(spark, sf001, tmp_path):
    root = str(tmp_path / "fact")
    read_table(spark, sf001, "kpi_entries").filter(F.col("source").isNotNull() & F.col("years").isNotNull()) \
        .write.partitionBy("source", "years").parquet(root)
    refreshed = plan.plan_refresh_load(spark, sf001)
    pr.publish_budget_slice(refreshed, root, plan.CONTEXT)
    got = spark.read.parquet(root).filter("source = 'SRC_BUDGET' AND years = 2025").count()
    assert got == refreshed.filter("source = 'SRC_BUDGET' AND years = 2025").count()


def test_swap_in_keeps_previous(spark, tmp_path):
    path = str(tmp_path / "grid")
    spark.range(3).write.parquet(path)
    backup = swap_in(spark.range(5), path)
    assert spark.read.parquet(path).count() == 5 and spark.read.parquet(backup).count() == 3


def test_run_sync_twice_is_stable(spark, sf001, tmp_path):
    from ledgerkit.plans import eligibility as el
    grid_path, log = str(tmp_path / "grid"), str(tmp_path / "log")
    read_table(spark, sf001, "eligibility_grid").write.parquet(grid_path)
    procs, hist, ratings = (read_table(spark, sf001, t) for t in ["merit_processes", "employee_history", "ratings"])
    el.run_sync(grid_path, procs, hist, ratings, log)
    first = sorted(tuple(r) for r in spark.read.parquet(grid_path).collect())
    counts = {(r.merge_name, r.action): r.rows for r in el.run_sync(grid_path, procs, hist, ratings, log).collect()}
    assert sorted(tuple(r) for r in spark.read.parquet(grid_path).collect()) == first
    assert counts[("sync", "INSERT")] == 0 and counts[("sync", "DELETE")] == 0
    assert spark.read.parquet(log).count() == 12


def test_run_traffic_lights_and_growth(spark, sf001, tmp_path):
    kpi = read_table(spark, sf001, "kpi_entries").filter("currency = 'EUR'")
    comps = rp.light_comparisons(2025, 9, 3)
    pol = rp.polarity_long(read_table(spark, sf001, "kpi_catalog"), list(comps))
    log = rp.run_traffic_lights(kpi, pol, comps, str(tmp_path / "report"), str(tmp_path / "log"), "r1").first()
    assert log.rows == spark.read.parquet(str(tmp_path / "report")).count() > 0
    glog = rp.run_growth_load(read_table(spark, sf001, "wide_kpis"), 2025, reporting.GROWTH_VERSIONS,
                              str(tmp_path / "deck"), str(tmp_path / "log")).first()
    assert glog.rows == reporting.growth_deck_load(spark, sf001).filter("years = 2025").count()


def test_ingest_workbooks(spark, sf001, tmp_path):
    from ledgerkit.plans.masters import ingest_workbooks
    files = read_table(spark, sf001, "landed_files")
    manifest = ingest_workbooks(files, str(tmp_path / "sheets"), str(tmp_path / "quarantine"))
    assert manifest.count() == files.count()
    tables = spark.read.parquet(str(tmp_path / "sheets")).select("table_name").distinct().count()
    assert tables >= 1
