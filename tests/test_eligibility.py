import datetime as dt

import pytest

from ledgerkit.jobs import eligibility as jobs
from ledgerkit.plans import eligibility as el
from ledgerkit.sources.tables import read_table
from tests.oracle import assert_matches, normalise

CASES = [
    (jobs.eligibility_sync, jobs.ELIGIBILITY_SYNC_SQL),
    (jobs.eligibility_exclusions, jobs.ELIGIBILITY_EXCLUSIONS_SQL),
    (jobs.merge_action_counts, jobs.MERGE_ACTION_COUNTS_SQL),
    (jobs.eligible_headcount_by_company, jobs.ELIGIBLE_HEADCOUNT_BY_COMPANY_SQL),
    (jobs.merge_update_frozen, jobs.MERGE_UPDATE_FROZEN_SQL),
    (jobs.update_from_renumber, jobs.UPDATE_FROM_RENUMBER_SQL),
    (jobs.optional_scope_filter, jobs.OPTIONAL_SCOPE_FILTER_SQL),
    (jobs.snapshot_table, jobs.SNAPSHOT_TABLE_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, job, sql, where):
    base = request.getfixturevalue(where)
    assert_matches(job(spark, base), sql, base)


def test_second_sync_changes_nothing(spark, sf001, tmp_path):
    grid, procs, hist, ratings = (read_table(spark, sf001, t) for t in
                                  ["eligibility_grid", "merit_processes", "employee_history", "ratings"])
    once = el.sync_grid(grid, procs, hist, ratings)
    once.write.parquet(str(tmp_path / "g1"))
    g1 = spark.read.parquet(str(tmp_path / "g1"))
    twice = el.sync_grid(g1, procs, hist, ratings)
    assert normalise(twice.collect()) == normalise(g1.collect())
    counts = {(r.merge_name, r.action): r.rows for r in el.sync_action_counts(g1, procs, hist, ratings).collect()}
    assert counts[("sync", "INSERT")] == 0 and counts[("sync", "DELETE")] == 0


def test_scope_filter_leaves_other_scopes(spark, sf001):
    grid, procs, hist, ratings = (read_table(spark, sf001, t) for t in
                                  ["eligibility_grid", "merit_processes", "employee_history", "ratings"])
    out = el.sync_grid(grid, procs, hist, ratings, el.SyncOptions(scope=2))
    kept = out.join(procs.filter("scope_id <> 2").select("process_id"), "process_id", "left_semi")
    orig = grid.join(procs.filter("scope_id <> 2").select("process_id"), "process_id", "left_semi")
    assert normalise(kept.collect()) == normalise(orig.collect())


def test_exclusions_and_eligible_rows_split_the_candidates(spark, sf001):
    grid, procs, hist, ratings = (read_table(spark, sf001, t) for t in
                                  ["eligibility_grid", "merit_processes", "employee_history", "ratings"])
    pairs = lambda df: {(r.process_id, r.employee_code) for r in df.select(*el.GRID_KEY).collect()}
    out = el.exclusions(grid, procs, hist)
    eligible = pairs(el.eligible_rows(procs, hist, ratings, el.SyncOptions()))
    assert eligible and not pairs(out) & eligible
    deleted = el.sync_changes(grid, procs, hist, ratings, el.SyncOptions()).filter("_action = 'DELETE'")
    assert pairs(out.filter("in_grid")) == pairs(deleted)


def test_attributes_come_from_the_scope_companies(spark):
    procs = spark.createDataFrame(
        [(1, 3, 2025, ["A"], dt.date(2025, 6, 30), dt.date(2025, 9, 30), False)],
        "process_id int, scope_id int, year int, company_codes array<string>, eligibility_cutoff date, data_cutoff date, "
        "is_archived boolean")
    day = dt.date
    hist = spark.createDataFrame([
        (1, "moved", "A", "PL", "J1", 1, 6, day(2025, 1, 1), day(2025, 8, 1), None, 10),
        (2, "moved", "B", "DE", "J2", 1, 9, day(2025, 8, 2), day(2025, 12, 31), None, 20),
        (3, "stays", "A", "PL", "J1", 1, 6, day(2025, 1, 1), day(2025, 12, 31), None, 10),
        (4, "stays", "A", None, "J3", None, None, day(2025, 8, 2), day(2025, 12, 31), None, 30)],
        "history_id long, employee_code string, company_code string, country_code string, job_code string, status int, "
        "nb_months int, start_date date, end_date date, termination_date date, annual_salary int")
    ratings = spark.createDataFrame([], "employee_code string, year int, rated_at timestamp, rating_id int")
    rows = {r.employee_code: r for r in el.eligible_rows(procs, hist, ratings, el.SyncOptions()).collect()}
    got = {k: (r.company_code, r.country_code, r.job_code, r.nb_months, r.annual_salary) for k, r in rows.items()}
    assert got == {"moved": (None, "", "J1", 12, None), "stays": ("A", "", "J1", 12, 30)}
