"""Employee histories cut so that one record counts on any day."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerkit.jobs import history as jobs
from ledgerkit.operators.temporal import runs_until, without_overlaps
from tests.oracle import assert_matches


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, where):
    base = request.getfixturevalue(where)
    assert_matches(jobs.employee_timeline_rebuild(spark, base), jobs.EMPLOYEE_TIMELINE_REBUILD_SQL, base)


def _cut(spark, rows):
    df = spark.createDataFrame(rows, "who string, id long, s date, e date")
    return {(r.who, r.id, r.valid_from, r.valid_to) for r in without_overlaps(df, "who", "id", "s", "e").collect()}


def test_interrupted_row_gives_two_runs(spark):
    day = lambda d: dt.date(2025, 5, d)
    assert _cut(spark, [("a", 1, day(1), day(31)), ("a", 2, day(10), day(12))]) == {
        ("a", 1, day(1), day(9)), ("a", 2, day(10), day(12)), ("a", 1, day(13), day(31))}


def test_unusable_rows_and_the_last_day_of_the_calendar(spark):
    day = lambda d: dt.date(2025, 5, d)
    assert _cut(spark, [("a", 1, None, day(3)), ("a", 2, day(3), None), ("a", 3, day(5), day(4)),
                        ("b", 4, day(1), dt.date.max), ("b", 5, day(1), day(1))]) == {
        ("b", 5, day(1), day(1)), ("b", 4, day(2), dt.date.max)}
    assert _cut(spark, []) == set()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from("ab"), st.integers(1, 25), st.integers(1, 25)), max_size=14))
def test_each_day_has_the_latest_row(spark, rows):
    rows = [(who, i, dt.date(2025, 5, a), dt.date(2025, 5, b)) for i, (who, a, b) in enumerate(rows)]
    days = {}
    for who in "ab":
        for d in range(1, 26):
            day = dt.date(2025, 5, d)
            valid = [(s, i) for w, i, s, e in rows if w == who and s <= day <= e]
            if valid:
                days[who, day] = max(valid)[1]
    got, runs = {}, _cut(spark, rows)
    for who, i, a, b in runs:
        for n in range((b - a).days + 1):
            assert (who, a + dt.timedelta(n)) not in got
            got[who, a + dt.timedelta(n)] = i
        assert days.get((who, a - dt.timedelta(1))) != i and days.get((who, b + dt.timedelta(1))) != i
    assert got == days


def test_runs_stop_before_the_next_start():
    open_rows = [(20, {"id": 1}), (5, {"id": 2})]
    assert list(runs_until(open_rows, 3, 9)) == [({"id": 2}, 3, 5), ({"id": 1}, 6, 8)]
    assert open_rows == [(20, {"id": 1})]
