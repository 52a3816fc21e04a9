"""Physical-plan checks: the plans Spark picks for the jobs keep their shape."""

import re

import pytest

from ledgerkit.jobs import ( labels, plan, reporting
                            )


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_expands_the_pre_aggregate(spark, sf001):
    p = executed(reporting.kpi_rollup_eight_sets(spark, sf001))
    gen = p.index("Generate")
    first_agg = p.rindex("HashAggregate")
    assert gen < first_agg


def test_dimension_joins_are_broadcast(spark, sf001):
    p = executed(reporting.kpi_rollup_eight_sets(spark, sf001))
    assert p.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in p
