"""Property tests over generated rows (made up for the tests)."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from ledgerkit.operators.merge import merge
from ledgerkit.operators.rollup import Hierarchy, hierarchy_rollup

keys = st.integers(0, 6)
vals = st.integers(-50, 50)


def _merge(tgt, src):
    return merge(tgt, src, ["k"], scope=F.col("s"), update={"v": F.col("src.v")},
                 insert={"k": F.col("src.k"), "v": F.col("src.v"), "s": F.lit(True)}, delete_missing=True)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(keys, st.booleans(), vals), unique_by=lambda r: r[0], max_size=6),
       st.lists(st.tuples(keys, vals), unique_by=lambda r: r[0], max_size=6))
def test_merge_idempotent_and_scoped(spark, target, source):
    tgt = spark.createDataFrame(target, "k int, s boolean, v int")
    src = spark.createDataFrame(source, "k int, v int")
    once = _merge(tgt, src)
    once_rows = sorted(tuple(r) for r in once.collect())
    twice = sorted(tuple(r) for r in _merge(spark.createDataFrame(once_rows, "k int, s boolean, v int"), src).collect())
    assert once_rows == twice
    out_of_scope = sorted(t for t in target if not t[1])
    assert sorted(r for r in once_rows if not r[1]) == out_of_scope


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["x", "y"]), vals), min_size=1, max_size=8))
def test_rollup_levels_sum_to_total(spark, rows):
    df = spark.createDataFrame([(o, p, Decimal(v)) for o, p, v in rows], "o string, p string, v decimal(38,6)")
    org = Hierarchy("org", [("o", "o")], root="ORU_ROOT")
    prod = Hierarchy("prod", [("p", "p")], root="MRU_ROOT")
    out = hierarchy_rollup(df, [org, prod], [], "v").collect()
    total = sum(v for _, _, v in rows)
    for level in ("o",):
        assert sum(r.v for r in out if r.org_level == level and r.prod_level == "ALL") == total
    assert sum(r.v for r in out if r.org_level == "ALL" and r.prod_level == "p") == total
    assert not [r for r in out if r.org_level == "ALL" and r.prod_level == "ALL"]
