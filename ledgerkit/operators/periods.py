"""Period derivations on the long fact: to-date totals, quarter fan-out, signed remaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.operators.joins import counted_broadcast


def to_date_totals(df: DataFrame, series: Sequence[str], rep_month: int, rep_quarter: int,
                   value: str = "value") -> DataFrame:
    """One YTD row (ITM months 1..rep_month) and one YTQ row (ITQ quarters
    1..rep_quarter) per series, both at period 0; a row exists only when it has input.
    Not a running sum: one filter, one relabel and one aggregate."""
    src = df.filter(((F.col("type") == "ITM") & F.col("months").between(1, rep_month))
                    | ((F.col("type") == "ITQ") & F.col("months").between(1, rep_quarter)))
    tagged = src.select(*series, F.when(F.col("type") == "ITM", "YTD").otherwise("YTQ").alias("type"), value)
    return (tagged.groupBy(*series, "type").agg(F.sum(value).alias(value))
            .select(*series, "type", F.lit(0).alias("months"), value))


def quarter_rollups(df: DataFrame, series: Sequence[str], rep_quarter: int,
                    value: str = "value", always_ytq: bool = False) -> DataFrame:
    """From ITQ rows (months 1-4): ITQ per present quarter, YTQ (period 0) over quarters
    1..rep_quarter and FY (period 12) over all quarters, per series. A YTQ row exists
    only when a quarter up to ``rep_quarter`` is present, unless ``always_ytq`` (then
    it is NULL when none is)."""
    q = (df.filter((F.col("type") == "ITQ") & F.col("months").between(1, 4))
         .groupBy(*series, "months").agg(F.sum(value).alias(value)))
    v = F.col(value)
    early = F.col("months") <= rep_quarter
    ytq = F.struct(F.lit("YTQ").alias("type"), F.lit(0).alias("m"), F.when(early, v).alias("v"))
    labels = F.array(
        F.struct(F.lit("ITQ").alias("type"), F.col("months").alias("m"), v.alias("v")),
        ytq if always_ytq else F.when(early, ytq),
        F.struct(F.lit("FY").alias("type"), F.lit(12).alias("m"), v.alias("v")))
    ex = q.select(*series, F.explode(labels).alias("_l")).filter(F.col("_l").isNotNull())
    return (ex.groupBy(*series, F.col("_l.type").alias("type"), F.col("_l.m").alias("months"))
            .agg(F.sum("_l.v").alias(value)))


def signed_remap(df: DataFrame, mapping: DataFrame, unit: str, keys: Sequence[str],
                 value: str = "value") -> DataFrame:
    """Synthetic units as signed sums of existing ones. ``mapping`` has columns
    ``to_unit, from_unit, multiplier`` (many-to-many); only the new rows are returned,
    with ``unit`` set to the synthetic unit. The mapping is counted and broadcast (Catalyst
    has no size estimate for rows given in the program), so the fact is joined map-side even
    when one source unit is very large."""
    m = counted_broadcast(mapping)
    j = df.join(m, df[unit] == m["from_unit"])
    out = j.groupBy(F.col("to_unit").alias(unit), *keys).agg(
        F.sum(F.col("multiplier") * F.col(value)).alias(value))
    return out.withColumn(value, F.col(value).cast(df.schema[value].dataType))
