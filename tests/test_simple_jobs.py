import pytest

from ledgerkit.jobs import history, labels, runs, units
from tests.oracle import assert_matches

CASES = [
    (labels.parse_period_labels, labels.PARSE_PERIOD_LABELS_SQL),
    (labels.parse_scenario_labels, labels.PARSE_SCENARIO_LABELS_SQL),
    (labels.forecast_version_rewrite, labels.FORECAST_VERSION_REWRITE_SQL),
    (runs.run_log_publish, runs.RUN_LOG_PUBLISH_SQL),
    (labels.reporting_calendar_context, labels.REPORTING_CALENDAR_CONTEXT_SQL),
    (labels.code_recode, labels.CODE_RECODE_SQL),
    (runs.run_duration_hms, runs.RUN_DURATION_HMS_SQL),
    (runs.latest_run_per_process, runs.LATEST_RUN_PER_PROCESS_SQL),
    (runs.update_where_flag, runs.UPDATE_WHERE_FLAG_SQL),
    (units.like_class_filter, units.LIKE_CLASS_FILTER_SQL),
    (units.regex_full_match_filter, units.REGEX_FULL_MATCH_FILTER_SQL),
    (units.case_insensitive_lookup, units.CASE_INSENSITIVE_LOOKUP_SQL),
    (units.hot_unit_share, units.HOT_UNIT_SHARE_SQL),
    (units.org_unit_descendants, units.ORG_UNIT_DESCENDANTS_SQL),
    (units.org_unit_closure, units.ORG_UNIT_CLOSURE_SQL),
    (units.unit_root_paths, units.UNIT_ROOT_PATHS_SQL),
    (history.point_in_time_history, history.POINT_IN_TIME_HISTORY_SQL),
    (history.employee_history_overlaps, history.EMPLOYEE_HISTORY_OVERLAPS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, job, sql, where):
    base = request.getfixturevalue(where)
    assert_matches(job(spark, base), sql, base)


def test_messages_are_published_once(spark, sf001, tmp_path):
    from ledgerkit.plans.runlog import publish_messages, run_messages
    from ledgerkit.sources.tables import read_table
    messages = run_messages(read_table(spark, sf001, "job_runs"))
    first = publish_messages(messages.where("run_id % 4 = 0"), "messages_twice", str(tmp_path / "log")).count()
    publish_messages(messages, "messages_twice", str(tmp_path / "log"))
    again = publish_messages(messages, "messages_twice", str(tmp_path / "log"))
    assert first < again.count() == messages.count() == again.select("run_id").distinct().count()


def test_labels_survive_the_way_back(spark):
    from ledgerkit.functions.periods import version_styles
    labels = ["Actual2024", "A2025", "FC2025007", "FC2025013", "fc2025007", "A2025 ", "A2025\n", None]
    there = spark.createDataFrame([(x,) for x in labels], "x string").select("x", version_styles("x", "extract").alias("v")).select("x", "v.*")
    back = there.select("x", "short_label", version_styles("deck_label", "deck", "version_year").extract_label.alias("y")).collect()
    assert [(r.y, r.short_label) for r in back] == [("Actual2024", "Actual"), ("A2025", "AOP"), ("FC2025007", "FC 07")] + [(None, None)] * 5
