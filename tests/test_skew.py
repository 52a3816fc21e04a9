"""Operators that must stay correct when one key holds most rows (made-up rows)."""

import datetime as dt
from decimal import Decimal
from ledgerkit.operators.temporal import interval_overlaps, latest_per_key


def test_overlaps_hot_key_brute_force(spark):
    base = dt.date(2024, 1, 1)
    rows = []
    for i in range(300):
        key = "HOT" if i % 10 else f"E{i}"
        s = base + dt.timedelta(days=(i * 37) % 400)
        e = s + dt.timedelta(days=(i * 13) % 90 - 5)  # some intervals are inverted
        rows.append((key, i, s, e))
    rows.append(("HOT", 1000, None, base))
    df = spark.createDataFrame(rows, "k string, id long, s date, e date")
    got = {(r.id_a, r.id_b, r.overlap_days) for r in interval_overlaps(df, "k", "id", "s", "e").collect()}
    want = set()
    valid = [r for r in rows if r[2] is not None and r[3] is not None]
    for a in valid:
        for b in valid:
            if a[0] == b[0] and a[1] < b[1] and a[2] <= b[3] and b[2] <= a[3]:
                want.add((a[1], b[1], (min(a[3], b[3]) - max(a[2], b[2])).days + 1))
    assert got == want


def test_latest_per_key_null_key(spark):
    df = spark.createDataFrame([(None, 1, "x"), (None, 2, "y"), ("k", 1, "z")], "k string, t int, p string")
    got = {(r.k, r.p) for r in latest_per_key(df, ["k"], ["t"]).collect()}
    assert got == {(None, "y"), ("k", "z")}
