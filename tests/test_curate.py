"""The clean fact and the missing months against SQL, and the month-end chain on clean tables."""

import datetime as dt

import pytest

from ledgerkit.jobs import close, curate as jobs, quality
from ledgerkit.plans import curate
from ledgerkit.sources.tables import FACT_SCHEMA, read_table, table_path
from tests.oracle import assert_matches

CASES = [
    (jobs.kpi_fact_curate, jobs.KPI_FACT_CURATE_SQL),
    (jobs.missing_actuals_report, jobs.MISSING_ACTUALS_REPORT_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, job, sql, where):
    base = request.getfixturevalue(where)
    assert_matches(job(spark, base), sql, base)


def test_unusable_rows_are_kept_with_all_reasons(spark, tmp_path):
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)

    def entry(entry_id, loaded_at, value=1, **changed):
        row = dict(source="S", kpi_key="K1", oru_key="O1", data_type="ACT", type="ITM", months=1, years=2025, currency="EUR") | changed
        return {f.name: row.get(f.name) for f in FACT_SCHEMA.fields} | {"entry_id": entry_id, "value": value, "loaded_at": loaded_at}

    rows = [entry(1, early), entry(2, early, 2, oru_key=" o1", mru_key=""), entry(3, late, None), entry(4, late, oru_key="O2", type="itm ", data_type="PFC")]
    fact = spark.createDataFrame([tuple(r.values()) for r in rows], FACT_SCHEMA.simpleString()[7:-1].replace(":", " ").replace("value decimal(38,6)", "value int"))
    refs = {"oru_key": spark.createDataFrame([("O1",)], "unit_key string"), "kpi_key": spark.createDataFrame([("K1",)], "kpi_key string")}
    clean = curate.curate_fact(fact, jobs.RULES, refs, str(tmp_path)).collect()
    assert [(r.entry_id, r.oru_key, r.value) for r in clean] == [(2, "O1", 2)]
    kept = {r.entry_id: (r.type, r.reasons) for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()}
    assert kept == {3: ("ITM", ["value is missing"]), 4: ("itm ", ["data_type is not allowed", "oru_key has no master record"])}


def test_month_end_runs_to_its_last_step(spark, sf0001, tmp_path):
    """On clean facts and with an open gate, every step of the close succeeds."""
    base = str(tmp_path / "warehouse")
    for name in ("plan_lines", "kpi_catalog", "wide_kpis", "units"):
        read_table(spark, sf0001, name).write.parquet(table_path(base, name))
    jobs.kpi_fact_curate(spark, sf0001).write.parquet(table_path(base, "kpi_entries"))
    assert quality.data_quality_summary(spark, base).where("rows > 0").count() == 0
    spark.createDataFrame([(1, "LOAD_ACTUALS", "ACT", "End of load", dt.datetime(2025, 9, 30, 1), dt.datetime(2025, 9, 30, 2), 5)],
                          read_table(spark, sf0001, "job_runs").schema).write.parquet(table_path(base, "job_runs"))
    log = close.month_end_chain(spark, base, dt.datetime(2025, 10, 1), str(tmp_path / "run")).orderBy("step_no").collect()
    assert [(r.step, r.status, r.detail) for r in log if r.status != "OK"] == [] and log[-1].step == "pivot_view"
