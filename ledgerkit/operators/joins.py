"""Join helpers: size-checked broadcast, presence-marked outer joins, null-safe keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.session import checkpoint_root

# Largest side shipped to every executor by a checked broadcast: at most this many rows,
# and at most this many bytes by Catalyst's size estimate of the side's plan.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024
# Below this estimate the side is small whatever its row count, and no counting job runs.
BROADCAST_NO_COUNT_BYTES = 16 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (from file sizes and column widths; no job)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after proving it small. Catalyst's size estimate (file sizes
    through filters, projections and aggregates, which only shrink data) must be at most
    ``max_bytes``; a side estimated above a few megabytes must also count at most
    ``max_rows`` rows (reading at most ``max_rows + 1``). Above either bound the frame is
    returned unhinted, and Catalyst/AQE plan a shuffled join instead."""
    size = estimated_bytes(df)
    if size > max_bytes:
        return df
    # A generator (explode) can multiply rows beyond the estimate, so such a side is counted.
    grows = "Generate" in df._jdf.queryExecution().optimizedPlan().toString()
    if (size <= BROADCAST_NO_COUNT_BYTES and not grows) or df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def counted_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a derived side with short rows, such as one statistic per group, if it has at
    most ``max_rows`` rows. Its joins make Catalyst's estimate far too high, so the side is written
    to the checkpoint folder once and counted. Above the limit it is returned unhinted."""
    checkpoint_root(df.sparkSession)
    # Aliases give the columns an identity of their own, apart from those of the joined side.
    written = df.checkpoint().select(*[F.col(c).alias(c) for c in df.columns])
    return F.broadcast(written) if written.limit(max_rows + 1).count() <= max_rows else written


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Equality on all ``keys`` where NULL equals NULL (still planned as a hash join)."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def plain_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Plain ``=`` on all keys: a NULL key never matches."""
    cond = None
    for k in keys:
        c = left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                 null_safe: bool = True) -> DataFrame:
    """Join on same-named ``keys`` (NULL equal to NULL when ``null_safe``), keeping one
    copy of each key column (the left one, or the right one for right-only rows)."""
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_rk_{k}"]) if null_safe else left[k] == r[f"_rk_{k}"]
        cond = c if cond is None else cond & c
    j = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return j
    key_cols = [F.coalesce(left[k], r[f"_rk_{k}"]).alias(k) if how in ("right", "full_outer", "outer")
                else left[k] for k in keys]
    rest = [left[c] for c in left.columns if c not in keys] + [r[c] for c in right.columns if c not in keys]
    return j.select(*key_cols, *rest)
