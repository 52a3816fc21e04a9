
from ledgerkit.jobs import close
from ledgerkit.plans.chain import StepFailed, run_chain


def test_chain_stops_at_first_failure(spark, tmp_path):
    def boom():
        raise StepFailed("closed")

    log = run_chain(spark, [("a", lambda: spark.range(3)), ("b", boom), ("c", lambda: spark.range(1))],
                    str(tmp_path / "run")).orderBy("step_no").collect()
    assert [(r.step, r.status, r.rows) for r in log] == [("a", "OK", 3), ("b", "FAILED", None), ("c", "SKIPPED", None)]


def test_month_end_close_log(spark, sf001):
    log = close.month_end_close(spark, sf001).orderBy("step_no").collect()
    assert [r.step for r in log][:3] == ["gate_check", "staging_load", "data_checks"]
    statuses = [r.status for r in log]
    if "FAILED" in statuses:
        first = statuses.index("FAILED")
        assert all(s == "OK" for s in statuses[:first]) and all(s == "SKIPPED" for s in statuses[first + 1:])
    assert log[0].status in ("OK", "FAILED")


def test_open_gate_runs_until_checks_fail(spark, sf001, tmp_path):
    import datetime as dt
    # The deck gate is open at the start of September in these tables; the dirty rows then
    # fail the data checks, which must stop the chain before the plan refresh.
    log = close.month_end_chain(spark, sf001, dt.datetime(2025, 9, 1), str(tmp_path / "run"))
    got = [(r.step, r.status) for r in log.orderBy("step_no").collect()]
    assert got[:3] == [("gate_check", "OK"), ("staging_load", "OK"), ("data_checks", "FAILED")]
    assert all(status == "SKIPPED" for _, status in got[3:])


def test_runs_after_the_last_check_are_not_seen(spark):
    import datetime as dt

    from ledgerkit.plans.gates import gate_decisions
    day = dt.datetime
    runs = spark.createDataFrame([
        (1, "LOAD", "ACT", "End of load", day(2025, 1, 1), day(2025, 1, 2)), (2, "OTHER", "ACT", "start", day(2025, 3, 1), day(2025, 3, 2)),
        (3, "LOAD", "ACT", "start", day(2025, 4, 1), None)],
        "run_id long, process_name string, category string, log_text string, started_at timestamp_ntz, ended_at timestamp_ntz")
    times = [day(2024, 12, 1), day(2025, 2, 1), day(2025, 3, 1, 12)]
    fires = {r.check_time: r.fire for r in gate_decisions(runs, {"G": ("LOAD", "ACT")}, {"LOAD": 1}, times).collect()}
    assert fires == {times[0]: False, times[1]: True, times[2]: False}
