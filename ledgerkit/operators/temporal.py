"""Time-aware operators: latest row per key, point-in-time joins, interval overlaps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkit.operators.keys import with_ids


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (later columns break
    ties; NULLs sort lowest). Planned as a grouped ``max_by`` aggregate, which combines
    partially before the shuffle, so a hot key never gathers its rows in one task."""
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    payload = F.struct(*[F.col(c) for c in rest])
    picked = df.groupBy(*keys).agg(F.max_by(payload, F.struct(*order_cols)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def valid_at(at: Column, start: Column, end: Column) -> Column:
    """``start <= at <= end``; a NULL bound never matches."""
    return (start <= at) & (at <= end)


def point_in_time(left: DataFrame, history: DataFrame, keys: Sequence[str], at: str,
                  start: str = "start_date", end: str = "end_date", how: str = "inner") -> DataFrame:
    """History rows valid at each left row's cutoff ``at``: an equi-join on ``keys`` with
    a residual inclusive interval test (never a Cartesian product). Overlapping history
    rows all match."""
    cond = [left[k] == history[k] for k in keys]
    cond.append(valid_at(left[at], history[start], history[end]))
    joined = left.join(history, cond, how)
    for k in keys:
        joined = joined.drop(history[k])
    return joined


def interval_overlaps(df: DataFrame, key: str, id_col: str, start: str, end: str) -> DataFrame:
    """Pairs ``(id_a < id_b)`` of rows with the same ``key`` whose closed intervals overlap,
    with ``overlap_days`` (both bounds inclusive).

    Output-sensitive and skew-safe. Rows sorted by (key, start, id) get global positions;
    the rows starting inside a row's interval are the consecutive positions after it up
    to the last row (same key) starting on or before its end. That "reach" is found by
    counting, in one global sort of starts and ends together, the starts that precede
    each end: (position of the end among all events) - (position of the end among
    ends). Every step is a range-partitioned sort or an equi-join on a unique position,
    so no key is gathered in one task and no all-pairs join is formed."""
    rows = df.filter(F.col(start).isNotNull() & F.col(end).isNotNull()).select(
        F.col(key).alias("_k"), F.col(id_col).alias("_id"), F.col(start).alias("_s"),
        F.col(end).alias("_e"))
    data = with_ids(rows, ["_k", "_s", "_id"], start=0, id_col="_g")
    ends = with_ids(rows.select("_k", "_id", "_e"), ["_k", "_e", "_id"], start=0, id_col="_p")
    events = (rows.select("_k", F.col("_s").alias("_d"), F.lit(0).alias("_kind"), "_id")
              .unionByName(rows.select("_k", F.col("_e").alias("_d"), F.lit(1).alias("_kind"), "_id")))
    upos = with_ids(events, ["_k", "_d", "_kind", "_id"], start=0, id_col="_u").filter(F.col("_kind") == 1)
    reach = (upos.join(ends, ["_k", "_id"]).select("_k", "_id", (F.col("_u") - F.col("_p") - 1).alias("_reach")))
    a = data.join(reach, ["_k", "_id"]).filter(F.col("_reach") > F.col("_g"))
    pairs = a.select("_k", F.col("_id").alias("_ida"), F.col("_s").alias("_sa"), F.col("_e").alias("_ea"),
                     F.explode(F.sequence(F.col("_g") + 1, F.col("_reach"))).alias("_gb"))
    b = data.select(F.col("_g").alias("_gb"), F.col("_id").alias("_idb"), F.col("_s").alias("_sb"),
                    F.col("_e").alias("_eb"))
    # Candidates start inside the earlier row's interval; the overlap test proper also
    # drops pairs with an inverted interval.
    m = pairs.join(b, "_gb").filter((F.col("_sa") <= F.col("_eb")) & (F.col("_sb") <= F.col("_ea")))
    days = F.datediff(F.least("_ea", "_eb"), F.greatest("_sa", "_sb")) + 1
    return m.select(F.col("_k").alias(key), F.least("_ida", "_idb").alias(f"{id_col}_a"),
                    F.greatest("_ida", "_idb").alias(f"{id_col}_b"), days.cast("int").alias("overlap_days"))


def runs_until(open_rows: list[tuple[int, dict]], day: int, until: int | None) -> Iterator[tuple[dict, int, int]]:
    """Runs ``(row, first day, last day)`` from ``day`` up to the day before ``until``, or to the
    end. ``open_rows`` holds last days and rows, the one that counts first at the end; rows
    that are over are taken off."""
    while open_rows and (until is None or day < until):
        end, row = open_rows[-1]
        last = end if until is None else min(end, until - 1)
        if last >= day:
            yield row, day, last
            day = last + 1
        if end < day:
            open_rows.pop()


def without_overlaps(df: DataFrame, key: str, id_col: str, start: str, end: str) -> DataFrame:
    """Cut validity intervals so that at most one row per ``key`` is valid on any day: of the
    valid ones the latest to start, then the highest id.

    ``start`` and ``end`` (dates, both inclusive) are replaced by ``valid_from`` and ``valid_to``. A
    row that is interrupted gives a run on either side, one that never counts gives none;
    rows with a null bound or an inverted interval are left out.

    One pass over the rows sorted by key, start and id. It holds only rows that can still count
    after the current one, which all end on different days, so a key with very many rows takes
    no more memory than a short one."""
    kept = [c for c in df.columns if c not in (start, end)]
    schema = T.StructType([*df.select(*kept).schema.fields, T.StructField("valid_from", T.DateType()),
                           T.StructField("valid_to", T.DateType())])

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, day, open_rows, out_schema = None, 0, [], None
        for batch in chain(batches, [None]):
            runs = []
            if batch is None:
                runs += runs_until(open_rows, day, None)
            else:
                out_schema = pa.schema([*[batch.schema.field(c) for c in kept],
                                        pa.field("valid_from", pa.date32()), pa.field("valid_to", pa.date32())])
                for row in batch.to_pylist():
                    first, last = row[start].toordinal(), row[end].toordinal()
                    same = row[key] == current
                    runs += runs_until(open_rows, day, first if same else None)
                    if not same:
                        open_rows.clear()
                    while open_rows and open_rows[-1][0] <= last:
                        open_rows.pop()
                    open_rows.append((last, row))
                    current, day = row[key], first
            if runs:
                yield pa.RecordBatch.from_pylist([
                    {**row, "valid_from": dt.date.fromordinal(a), "valid_to": dt.date.fromordinal(b)}
                    for row, a, b in runs], schema=out_schema)

    rows = df.filter(F.col(start) <= F.col(end)).repartition(key).sortWithinPartitions(key, start, id_col)
    return rows.mapInArrow(sweep, schema)


def latest(df: DataFrame, order_by: Sequence[str | Column], n: int = 1) -> DataFrame:
    """``TOP(n) ... ORDER BY ... DESC``: the ``n`` latest rows by ``order_by`` (give a
    tie-breaker). Planned as a top-k (each partition keeps n rows), not a full sort."""
    cols = [F.col(c).desc() if isinstance(c, str) else c for c in order_by]
    return df.orderBy(*cols).limit(n)
