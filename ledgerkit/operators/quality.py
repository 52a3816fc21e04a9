"""Data checks. Each returns the violations as rows; nothing is fixed silently.

Checks that compare against master data pre-aggregate the fact to distinct values with
counts before joining, and join against size-checked broadcasts of the master keys, so
the large side is scanned once and never shuffled for a lookup.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.operators.joins import checked_broadcast


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Key values held by two or more rows (NULLs group together), with their count."""
    return df.groupBy(*keys).agg(F.count("*").alias(count_col)).filter(F.col(count_col) > 1)


def _names_where(conds: Mapping[str, Column]) -> Column:
    """Array of the names whose condition is true (for a one-pass multi-column check)."""
    arr = F.array(*[F.when(c, F.lit(name)) for name, c in conds.items()])
    return F.filter(arr, lambda x: x.isNotNull())


def null_violations(df: DataFrame, cols: Sequence[str], id_col: str) -> DataFrame:
    """One row per row id and required column that is NULL, all columns in one pass."""
    names = _names_where({c: F.col(c).isNull() for c in cols})
    return df.select(id_col, F.explode(names).alias("column_name"))


def any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def not_allowed(col: str, allowed: Sequence[str]) -> Column:
    """Case-sensitive allow-list test; NULL fails."""
    return F.col(col).isNull() | ~F.col(col).isin(list(allowed))


def domain_violations(df: DataFrame, domains: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per column and distinct failing value (NULL is one value) with the number
    of rows holding it. The fact is first reduced to distinct value combinations."""
    cols = list(domains)
    combos = df.groupBy(*cols).agg(F.count("*").alias("_n"))
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 not_allowed(c, domains[c]).alias("bad"))
        for c in cols]))
    exploded = combos.select(pairs.alias("p"), "_n").select("p.*", "_n").filter("bad")
    return exploded.groupBy("column_name", "value").agg(F.sum("_n").cast("long").alias("rows"))


def orphans(child: DataFrame, refs: Mapping[str, DataFrame]) -> DataFrame:
    """Foreign-key check: per column, distinct non-NULL values with no parent row, with
    the number of child rows holding each. ``refs`` maps a child column to a one-column
    frame of parent keys (exact comparison; a NULL child key passes)."""
    out = None
    for col, parent in refs.items():
        counts = (child.filter(F.col(col).isNotNull()).groupBy(col)
                  .agg(F.count("*").alias("rows")))
        keys = checked_broadcast(parent.select(F.col(parent.columns[0]).alias("_k")).distinct())
        missing = (counts.join(keys, counts[col] == keys["_k"], "left_anti")
                   .select(F.lit(col).alias("column_name"), F.col(col).cast("string").alias("value"),
                           "rows"))
        out = missing if out is None else out.unionByName(missing)
    return out


def orphan_flags(child: DataFrame, refs: Mapping[str, DataFrame], flag: str = "_orphan") -> DataFrame:
    """Add a boolean ``flag``: the row holds at least one orphan key. Each lookup is a
    left join to a size-checked broadcast of parent keys (no shuffle of the child)."""
    cond = F.lit(False)
    for i, (col, parent) in enumerate(refs.items()):
        alias = f"_hit{i}"
        keys = checked_broadcast(parent.select(F.col(parent.columns[0]).alias(f"_k{i}"),
                                               F.lit(True).alias(alias)).distinct())
        child = child.join(keys, child[col] == keys[f"_k{i}"], "left").drop(f"_k{i}")
        cond = cond | (F.col(col).isNotNull() & F.col(alias).isNull())
    return child.withColumn(flag, cond)


def limit_violations(df: DataFrame, id_col: str, max_length: Mapping[str, int],
                     ranges: Mapping[str, tuple[int, int]]) -> DataFrame:
    """One row per row id and failing column: text longer than its declared length
    (characters, not bytes) or a number outside its declared range; ``size`` is the
    length or the number."""
    checks = [F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"),
                                                F.length(c).cast("long").alias("size")))
              for c, n in max_length.items()]
    checks += [F.when(~F.col(c).between(lo, hi), F.struct(F.lit(c).alias("column_name"),
                                                           F.col(c).cast("long").alias("size")))
               for c, (lo, hi) in ranges.items()]
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return df.select(id_col, F.explode(found).alias("v")).select(id_col, "v.column_name", "v.size")


def limit_failed(max_length: Mapping[str, int], ranges: Mapping[str, tuple[int, int]]) -> Column:
    cond = F.lit(False)
    for c, n in max_length.items():
        cond = cond | F.coalesce(F.length(c) > n, F.lit(False))
    for c, (lo, hi) in ranges.items():
        cond = cond | F.coalesce(~F.col(c).between(lo, hi), F.lit(False))
    return cond


class ChecksFailed(RuntimeError):
    """Raised to block a publish when any data check reports failing rows."""


def require_clean(summary: DataFrame, count_col: str = "rows", name_col: str = "check") -> None:
    """Block publishing: raise when any check counts a failing row."""
    failing = summary.filter(F.col(count_col) > 0).collect()
    if failing:
        detail = ", ".join(f"{r[name_col]}={r[count_col]}" for r in failing)
        raise ChecksFailed(f"data checks failed: {detail}")
