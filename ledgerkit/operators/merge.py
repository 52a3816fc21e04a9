"""Merges and updates as pure functions from the old table to the new one.

Plain Parquet tables have no MERGE/UPDATE/DELETE, so each operator returns the new
table; the caller writes it to a new location before swapping it in (a plan must
never overwrite the files it is reading).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.operators.joins import plain_condition


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def update_where(df: DataFrame, cond: Column | None, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE df SET col = expr WHERE cond`` (all rows when ``cond`` is None). A NULL
    condition leaves the row unchanged, as in SQL."""
    test = F.lit(True) if cond is None else F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(test, _lit(v)).otherwise(F.col(c)) for c, v in assignments.items()})


def update_from(df: DataFrame, other: DataFrame, keys: Sequence[str],
                assignments: Mapping[str, str]) -> DataFrame:
    """``UPDATE df SET col = other.col FROM other WHERE keys match``.

    A presence marker (not ``coalesce``) decides whether a row matched, so a matched
    NULL is assigned. ``other`` must hold at most one row per key. ``assignments`` maps
    a target column to a column of ``other``."""
    o = other.select(*[F.col(k).alias(f"_uk_{k}") for k in keys],
                     *[F.col(src).alias(f"_uv_{tgt}") for tgt, src in assignments.items()],
                     F.lit(True).alias("_hit"))
    cond = [df[k] == o[f"_uk_{k}"] for k in keys]
    j = df.join(o, cond, "left")
    out = j.withColumns({t: F.when(F.col("_hit"), F.col(f"_uv_{t}")).otherwise(df[t])
                         for t in assignments})
    return out.select(*df.columns)


def merge(target: DataFrame, source: DataFrame, keys: Sequence[str], scope: Column | None = None,
          update: Mapping[str, Column] | None = None, insert: Mapping[str, Column] | None = None,
          delete_missing: bool = False, check_duplicates: bool = True) -> DataFrame:
    """Three-way ``MERGE`` into a filtered target; returns the whole new table.

    Target rows where ``scope`` is false or NULL pass through untouched. In-scope target
    rows that match a source row on ``keys`` (plain ``=``: NULL never matches) take the
    ``update`` expressions; unmatched in-scope rows are deleted when ``delete_missing``;
    unmatched source rows are inserted with the ``insert`` expressions (target columns
    not listed become NULL). Expressions may use ``F.col('src.<c>')`` and
    ``F.col('tgt.<c>')``. A target row matched by two source rows raises at run time.
    """
    test = F.lit(True) if scope is None else F.coalesce(scope, F.lit(False))
    in_scope = target.filter(test)
    out_scope = target.filter(~test)
    changes = merge_changes(in_scope, source, keys, update, insert, delete_missing, check_duplicates)
    kept = changes.filter(F.col("_action") != "DELETE").drop("_action")
    return out_scope.unionByName(kept)


def merge_changes(target: DataFrame, source: DataFrame, keys: Sequence[str],
                  update: Mapping[str, Column] | None = None, insert: Mapping[str, Column] | None = None,
                  delete_missing: bool = False, check_duplicates: bool = True) -> DataFrame:
    """The merge as rows of the new (in-scope) table plus an ``_action`` column:
    UPDATE, INSERT, DELETE or NONE (kept unmatched). One full outer join with presence
    markers; counting ``_action`` gives the merge's action counts."""
    t = target.withColumn("_t", F.lit(True)).alias("tgt")
    s = source.withColumn("_s", F.lit(True))
    if check_duplicates:
        # Source keys held by more than one row, found with a partially aggregated count
        # (no per-key window), then flagged on the source rows.
        dup = (source.groupBy(*keys).agg(F.count("*").alias("_n")).filter(F.col("_n") > 1)
               .select(*[F.col(k).alias(f"_dk_{k}") for k in keys], F.lit(2).alias("_dups")))
        s = s.join(dup, [s[k] == dup[f"_dk_{k}"] for k in keys], "left").drop(*[f"_dk_{k}" for k in keys])
    s = s.alias("src")
    cond = plain_condition(t, s, keys)
    j = t.join(s, cond, "full_outer")
    matched = F.col("_t").isNotNull() & F.col("_s").isNotNull()
    only_t = F.col("_t").isNotNull() & F.col("_s").isNull()
    only_s = F.col("_t").isNull() & F.col("_s").isNotNull()
    action = (F.when(matched, F.lit("UPDATE" if update is not None else "NONE"))
              .when(only_t, F.lit("DELETE" if delete_missing else "NONE"))
              .when(only_s, F.lit("INSERT" if insert is not None else "SKIP")))
    if check_duplicates:
        action = F.when(matched & (F.col("_dups") > 1), F.raise_error(
            F.lit("merge: a target row matches more than one source row"))).otherwise(action)
    j = j.withColumn("_action", action).filter(F.col("_action") != "SKIP")
    cols = []
    for c in target.columns:
        tc = F.col(f"tgt.{c}")
        expr = tc
        if update is not None and c in update:
            expr = F.when(matched, update[c]).otherwise(expr)
        ins = insert.get(c, F.lit(None)) if insert is not None else F.lit(None)
        expr = F.when(only_s, ins).otherwise(expr)
        cols.append(expr.cast(target.schema[c].dataType).alias(c))
    return j.select(*cols, "_action")


def action_counts(changes: DataFrame, merge_name: str) -> DataFrame:
    """Rows inserted, updated and deleted by one merge, zero for absent actions."""
    agg = changes.agg(*[F.count_if(F.col("_action") == a).alias(a) for a in ("INSERT", "UPDATE", "DELETE")])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(merge_name).alias("merge_name"), F.lit(a).alias("action"),
                 F.col(a).cast("long").alias("rows")) for a in ("INSERT", "UPDATE", "DELETE")])).alias("r")
    ).select("r.*")


def replace_slice(target: DataFrame, rows: DataFrame, where: Column) -> DataFrame:
    """Delete the slice ``where`` selects, then add ``rows``. Rows for which ``where``
    is false or NULL are kept; the old slice goes even when ``rows`` is empty."""
    keep = target.filter(~F.coalesce(where, F.lit(False)))
    return keep.unionByName(rows.select(*target.columns))
