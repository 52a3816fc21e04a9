"""Reshaping: pivot, unpivot, conditional measures and multi-level totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot(df: DataFrame, keys: Sequence[str], pivot_col: str, value: str,
          columns: Mapping[str, str], agg=F.max) -> DataFrame:
    """Long to wide: one row per group of ``keys`` and one output column per listed
    pivot value (``columns`` maps value -> output name), aggregated with ``agg``.

    The column list is fixed, so the schema never depends on the data; a listed value
    with no rows gives NULL, and rows with unlisted values still make their group
    appear. Planned as one hash aggregate of conditional aggregates."""
    return df.groupBy(*keys).agg(*[
        agg(F.when(F.col(pivot_col) == F.lit(v), F.col(value))).alias(name)
        for v, name in columns.items()])


def unpivot(df: DataFrame, ids: Sequence[str], columns: Mapping[str, object], name: str,
            value: str, keep_nulls: bool = False) -> DataFrame:
    """Wide to long: one row per input row and listed column (``columns`` maps a column
    to its label). NULL cells are dropped unless ``keep_nulls`` (SQL ``UNPIVOT``
    semantics). Runs inside one projection, with no shuffle."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(label).alias(name), F.col(c).alias(value)) for c, label in columns.items()]))
    out = df.select(*ids, cells.alias("_cell")).select(*ids, f"_cell.{name}", f"_cell.{value}")
    return out if keep_nulls else out.filter(F.col(value).isNotNull())


def conditional_sums(df: DataFrame, keys: Sequence[str], value: Column | str,
                     rules: Mapping[str, Column], null_as_zero: bool = True) -> DataFrame:
    """One measure per rule: the sum of ``value`` over the rows where the rule holds,
    0 elsewhere, all in a single aggregate."""
    v = F.col(value) if isinstance(value, str) else value
    if null_as_zero:
        v = F.coalesce(v, F.lit(0))
    return df.groupBy(*keys).agg(*[
        F.sum(F.when(cond, v).otherwise(F.lit(0))).alias(name) for name, cond in rules.items()])


def level_totals(df: DataFrame, detail_keys: Sequence[str], level_col: str, total_label: str,
                 keys: Sequence[str], value: str, detail_filter: Column | None = None,
                 level_names: tuple[str, str] = ("MARKET", "TOTAL")) -> DataFrame:
    """Detail totals per ``level_col`` (optionally filtered) unioned with a grand total
    per ``keys`` over all rows, the level column labelled ``total_label``.

    The input is aggregated once at the finest grain; both levels re-aggregate that
    small result, so the fact is scanned once. The filter applies to the detail only."""
    fine = df.groupBy(level_col, *detail_keys).agg(F.sum(value).alias(value))
    det = fine if detail_filter is None else fine.filter(detail_filter)
    detail = det.select(F.lit(level_names[0]).alias("level"), level_col, *detail_keys, value)
    total = (fine.groupBy(*keys).agg(F.sum(value).alias(value))
             .select(F.lit(level_names[1]).alias("level"), F.lit(total_label).alias(level_col),
                     *keys, value))
    return detail.unionByName(total)
