"""Running totals over large groups without putting a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hashed_unit(seed: int, *columns: str | Column) -> Column:
    """A repeatable pseudo-random number per row, above 0 and below 1."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (bits.cast("double") + 0.5) * F.lit(2.0 ** -53)


def running_totals(df: DataFrame, keys: Sequence[str], spread: str, order: Sequence[str],
                   value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one within ``keys``, in
    the order of ``spread`` and then ``order``.

    ``spread`` is a number of which no short range holds far more rows than its length. It cuts
    every group into slices, four for each shuffle partition and unit of ``spread``, so a group
    with a third of all rows is summed by many tasks: each sorts its own slices, and the sums of
    earlier slices are joined on.
    Keys may be null. Rows that tie in the whole order are taken in any order.
    """
    slices = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = df.withColumn("_slice", F.floor(F.col(spread) * slices))
    sums = cut.groupBy(*keys, "_slice").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_slice").alias("_at"),
                          F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    same = F.col("_slice") == F.col("_at")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    within = (Window.partitionBy(*keys, "_slice").orderBy(spread, *order)
              .rowsBetween(Window.unboundedPreceding, -1))
    total = F.coalesce(F.sum(value).over(within), F.lit(0)) + F.col("_offset")
    return cut.join(offsets, same).select(*df.columns, total.alias(name))


def join_per_key(rows: DataFrame, per_key: DataFrame, on: Column, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with a table of one row per key, where no task gets a hot key whole.

    ``size`` names the column of ``per_key`` that says how many of the ``total`` rows have the key.
    Fewer than a thousand keys can have over a thousandth of all rows each: these go to every task,
    and the other rows are joined by key. The two tables share no column name.
    """
    often = F.col(size) * 1000 > total
    hot = F.broadcast(per_key.where(often))
    return rows.join(hot, on).union(rows.join(hot, on, "left_anti").join(per_key.where(~often), on))
