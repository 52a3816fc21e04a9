"""Cases at the edges of single operators, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerkit.functions.periods import parse_period
from ledgerkit.functions.text import full_match
from ledgerkit.operators.hierarchy import descendants
from ledgerkit.plans.chain import run_chain
from ledgerkit.plans.gates import gate_decisions
from ledgerkit.streaming import batches


def test_deep_tree_is_whole_and_cycle_raises(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)], "child long, parent long")
    seeds = spark.createDataFrame([(0, 0)], "seed long, node long")
    assert descendants(edges, seeds).agg(F.max("depth"), F.count("*")).first() == (40, 41)
    loop = spark.createDataFrame([(1, 0), (0, 1)], "child long, parent long")
    with pytest.raises(ValueError, match="cycle"):
        descendants(loop, seeds)


def test_gate_fires_in_mid_month(spark):
    day = lambda d: dt.datetime(2025, 3, d)
    runs = spark.createDataFrame([(1, "LOAD", "KPI", "load end", day(8), day(9)), (2, "OTHER", "KPI", "x", day(12), day(13))],
                                 "run_id long, process_name string, category string, log_text string, "
                                 "started_at timestamp_ntz, ended_at timestamp_ntz")
    found = gate_decisions(runs, {"DECK": ("LOAD", "KPI")}, {}, [day(10), day(20)]).collect()
    assert {r["check_time"]: r["fire"] for r in found} == {day(10): True, day(20): False}


def test_whole_text_must_match(spark):
    df = spark.createDataFrame([("2025.01",), ("2025.01\n",)], "t string")
    assert [r[0] for r in df.select(parse_period("t").year).collect()] == [2025, None]
    assert [r[0] for r in df.select(full_match("t", r"[0-9.]+")).collect()] == [True, False]


def test_failure_without_text_is_logged(spark, tmp_path):
    def fail():
        raise RuntimeError

    log = run_chain(spark, [("a", fail), ("b", fail)], str(tmp_path)).collect()
    assert [r["status"] for r in log] == ["FAILED", "SKIPPED"] and log[0]["detail"].startswith("RuntimeError")


def test_increments_are_read_with_their_batch(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "x long")
    root = str(tmp_path / "t")
    batches.create_table(spark, root, df.schema)
    assert batches.read_batches(spark, root, df.schema).count() == 0
    for epoch in (0, 1, 1):  # a replayed batch replaces itself
        batches.write_batch(df, root, epoch)
    assert sorted(r["batch_id"] for r in batches.read_batches(spark, root, df.schema).collect()) == [0, 1]
    assert batches.read_last_batch(spark, root, df.schema).collect() == df.collect()
