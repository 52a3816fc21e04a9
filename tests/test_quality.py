import pytest

from ledgerkit.jobs import quality as jobs
from ledgerkit.operators import quality as q
from tests.oracle import assert_matches


@pytest.mark.parametrize("job, sql", [
    (jobs.check_unique_keys, jobs.CHECK_UNIQUE_KEYS_SQL),
    (jobs.check_required_values, jobs.CHECK_REQUIRED_VALUES_SQL),
    (jobs.check_allowed_values, jobs.CHECK_ALLOWED_VALUES_SQL),
    (jobs.check_orphan_references, jobs.CHECK_ORPHAN_REFERENCES_SQL),
    (jobs.check_column_limits, jobs.CHECK_COLUMN_LIMITS_SQL),
    (jobs.data_quality_summary, jobs.DATA_QUALITY_SUMMARY_SQL),
])
@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, job, sql, where):
    base = request.getfixturevalue(where)
    assert_matches(job(spark, base), sql, base)


def test_publish_blocked(spark, sf001, tmp_path):
    summary = jobs.data_quality_summary(spark, sf001)
    with pytest.raises(q.ChecksFailed):
        jobs.publish_if_clean(summary, summary, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_orphans_null_passes(spark):
    child = spark.createDataFrame([("a",), (None,), ("z",), ("z",)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    rows = q.orphans(child, {"k": parent}).collect()
    assert [(r.value, r.rows) for r in rows] == [("z", 2)]
