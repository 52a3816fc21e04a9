"""Deck and report loads against the same queries in SQL, and on small tables."""

import datetime as dt

import pytest

from ledgerkit.jobs import deck as jobs
from ledgerkit.plans import deck, lights
from ledgerkit.sources.tables import read_table
from tests.oracle import assert_matches

CASES = [
    (jobs.growth_deck_replace, jobs.GROWTH_DECK_REPLACE_SQL),
    (jobs.deck_load_run, jobs.DECK_LOAD_RUN_SQL),
    (jobs.deck_facts_load, jobs.DECK_FACTS_LOAD_SQL),
    (jobs.traffic_light_report_append, jobs.TRAFFIC_LIGHT_REPORT_APPEND_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, job, sql, where):
    base = request.getfixturevalue(where)
    assert_matches(job(spark, base), sql, base)


def rows(df):
    return sorted(map(str, df.collect()))


def test_second_load_changes_nothing(spark, sf001, tmp_path):
    from ledgerkit.jobs import reporting
    first = jobs.deck_load_run(spark, sf001)
    steps = [deck.growth_step(reporting.growth_deck_load(spark, sf001), jobs.GROWTH_YEARS, jobs.VERSION_LABELS, jobs.LOADED_AT),
             deck.accuracy_step(reporting.forecast_accuracy_ranked(spark, sf001), 2025, jobs.LOADED_AT)]
    again = deck.publish_deck(first, steps, str(tmp_path), "again", jobs.LOADED_AT)
    assert rows(again) == rows(first)
    log = spark.read.parquet(str(tmp_path / "log")).first()
    assert log.rows == first.where("loaded_at = timestamp_ntz '2026-01-01'").count() > 0 and log.duration.startswith("0:")


def test_failing_step_publishes_nothing(spark, sf001, tmp_path):
    def fails(found):
        raise RuntimeError("no forecast")

    with pytest.raises(RuntimeError):
        deck.publish_deck(read_table(spark, sf001, "deck_rows"), [lambda found: found.limit(0), fails], str(tmp_path), "x", jobs.LOADED_AT)
    assert not list(tmp_path.iterdir())


def test_lights_stand_between_their_columns(spark):
    month_end = dt.date(2025, 9, 30)
    report = spark.createDataFrame(
        [("K1", team, "M", "O", "ACT", "EUR", month_end, key, name, value) for team, key, name, value in [
            (None, "1000450", "YTD Act CY", 95), (None, "1000460", "YTQ Tgt CY", 100), (None, "1000460", "YTQ Tgt CY", 90),
            ("T", "1000460", "YTQ Tgt CY", 100), ("T", "1000480", "FY Tgt CY", 1), ("T", "1000470", "fy fc cy", 1)]],
        "kpi_key string, comm_team string, mru_key string, oru_key string, data_type string, currency string, "
        "prompt_date date, column_key string, column_name string, value int")
    catalog = spark.createDataFrame([("K1", None, None, None, 1, 1, None, None)],
                                    "kpi_key string, pol_m_act_fc int, pol_q_act_pfc int, pol_q_act_tgt int, pol_ytd_act_tgt int, "
                                    "pol_fy_fc_tgt int, pol_lyq4_act_pfc int, pol_lyq4_act_tgt int")
    found = lights.light_rows(report, catalog, lights.report_comparisons(2025, 9)).collect()
    assert {(r.comm_team, r.column_name, r.column_key, r.value) for r in found} == {
        (None, "TL_YTD_ACTvsTGT", "1000455", 0), ("T", "TL_YTD_ACTvsTGT", "1000455", None), ("T", "TL_FY_FCvsTGT", "1000485", None)}
