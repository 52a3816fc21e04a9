import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerkit.functions.periods import parse_period, parse_scenario, scenario_label
from ledgerkit.functions.text import clean_name, elapsed_hms, like_to_regex
from ledgerkit.operators.reshape import pivot, unpivot
from ledgerkit.operators.temporal import latest


@pytest.mark.parametrize("label, expected", [
    ("2024.TOTAL", (2024, 12, "FY")), ("2024.Q3", (2024, 3, "ITQ")), ("2024.07", (2024, 7, "ITM")),
    ("2024.X", (None, None, None)), ("2024.13", (None, None, None)), (None, (None, None, None)),
])
def test_parse_period(spark, label, expected):
    r = spark.createDataFrame([(label,)], "l string").select(parse_period("l").alias("p")).first().p
    assert (r.year, r.period, r.type_period) == expected


@pytest.mark.parametrize("seconds, text", [(3725, "1:02:05"), (90000, "25:00:00"), (0, "0:00:00")])
def test_elapsed_hms(spark, seconds, text):
    assert spark.createDataFrame([(seconds,)], "s long").select(elapsed_hms("s").alias("t")).first().t == text


def test_clean_names(spark):
    df = spark.createDataFrame([("Kwota ŁĄCZNA",), ("Tax ID",), ("net total",)], "h string")
    got = [r.c for r in df.select(clean_name("h").alias("c")).collect()]
    assert got == ["KWOTA_LACZNA", "TAX_ID", "NET_TOTAL"]
    t = spark.createDataFrame([("TEST_plan_Q1 data",)], "h string").select(clean_name("h", "table").alias("c"))
    assert t.first().c == "TEST_plan_Q1_data"


def test_like_classes():
    import re
    assert re.fullmatch(like_to_regex("_G0[1,3]"), "XG0,")
    assert not re.fullmatch(like_to_regex("OR[1-4]%"), "OR5")
    assert re.fullmatch(like_to_regex("%[_]%"), "A_B") and not re.fullmatch(like_to_regex("%[_]%"), "AB")


def test_scenario_label_round_trip(spark):
    df = spark.createDataFrame([("Actual2024",), ("A2025",), ("FC2025004",), ("FC2025002",)], "q string")
    p = parse_scenario("q")
    out = df.select("q", scenario_label(p.scenario, p.year, p.fc_quarter).alias("r")).collect()
    assert [(r.q, r.r) for r in out] == [("Actual2024", "Actual2024"), ("A2025", "A2025"),
                                        ("FC2025004", "FC2025004"), ("FC2025002", None)]


def test_latest(spark):
    df = spark.createDataFrame([("a", dt.datetime(2025, 1, 1), 1), ("b", dt.datetime(2025, 1, 1), 2)],
                               "p string, t timestamp_ntz, id int")
    assert latest(df, ["t", "id"]).first().p == "b"


cells = st.one_of(st.none(), st.integers(-5, 5))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), cells, cells), min_size=0, max_size=6,
                unique_by=lambda r: r[0]))
def test_unpivot_then_pivot_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "k string, a int, b int")
    long = unpivot(df, ["k"], {"a": "A", "b": "B"}, "name", "value")
    wide = pivot(long, ["k"], "name", "value", {"A": "a", "B": "b"})
    expected = {(k, a, b) for k, a, b in rows if a is not None or b is not None}
    assert {tuple(r) for r in wide.collect()} == expected


def test_timestamp_literals_ignore_session_zone(spark):
    from ledgerkit.functions.periods import ntz
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.range(1).select(ntz(dt.datetime(2026, 1, 1)).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == dt.datetime(2026, 1, 1)
