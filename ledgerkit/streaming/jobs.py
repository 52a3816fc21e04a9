"""Streaming transformations and their sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerkit.operators.temporal import latest_per_key
from ledgerkit.sources import workbooks as wb
from ledgerkit.streaming.batches import BATCH, read_batches, write_batch


def _trigger(writer, every: str | None):
    """``every`` like "5 minutes" runs on a schedule; None processes what is available
    and stops (an on-demand run)."""
    return writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)


def arrival_log(arrivals: DataFrame, tz: str = "UTC") -> DataFrame:
    """Log rows ``(relative_path, modification_time, processed_at)``; processed_at is
    the batch's processing time in the local zone ``tz``."""
    local = F.convert_timezone(None, F.lit(tz), F.current_timestamp().cast("timestamp_ntz"))
    return arrivals.select(F.col("path").alias("relative_path"), "modification_time",
                           local.cast("timestamp_ntz").alias("processed_at"))


def start_arrival_log(arrivals: DataFrame, sink: str, checkpoint: str, tz: str = "UTC",
                      every: str | None = None) -> StreamingQuery:
    """Append each arrival to the log exactly once (file sink plus checkpoint); a
    trigger with no new files writes nothing."""
    w = arrival_log(arrivals, tz).writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", checkpoint)
    return _trigger(w, every).start(sink)


def latest_values(loads: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The current value per key: the row with the greatest ``order`` wins, whatever order the
    rows came in. The aggregate sorts by its keys; a hash in front settles nearly every
    comparison."""
    hashed = loads.withColumn("_hash", F.xxhash64(*keys))
    return latest_per_key(hashed, ["_hash", *keys], order).drop("_hash")


def first_arrivals(loads: DataFrame, content: Sequence[str], first: str) -> DataFrame:
    """Streaming deduplication: per group of equal ``content`` (NULL equal to NULL), the
    row with the smallest ``first`` among those of the earliest micro-batch that held
    the group; later repeats, however late, never replace it. Emits, per micro-batch,
    the touched groups with ``_first_seen`` and ``_last_seen`` batch times; a group is
    new in the batch exactly when both are equal."""
    rows = loads.withColumn("_bt", F.current_timestamp())
    payload = F.struct(*[F.col(c) for c in loads.columns])
    agg = rows.groupBy(*content).agg(
        F.min_by(payload, F.struct("_bt", first)).alias("_row"),
        F.min("_bt").alias("_first_seen"), F.max("_bt").alias("_last_seen"))
    return agg.select("_row.*", "_first_seen", "_last_seen")


def latest_batch(root: str, keys: Sequence[str], order: Sequence[str]):
    """foreachBatch function: write the current value of every key that a micro-batch holds (a
    replayed batch replaces its own). :func:`current_from_increments` decides between batches,
    so no state is kept per key and a batch costs what its own rows cost."""
    def apply(batch: DataFrame, epoch: int) -> None:
        write_batch(latest_values(batch, keys, order), root, epoch)
    return apply


def increments_batch(root: str):
    """foreachBatch function: write the groups first seen in this micro-batch (see
    :func:`first_arrivals`); a replayed batch replaces its own."""
    def apply(batch: DataFrame, epoch: int) -> None:
        rows = batch.filter(F.col("_first_seen") == F.col("_last_seen")).drop("_first_seen", "_last_seen")
        write_batch(rows, root, epoch)
    return apply


def current_from_increments(spark, root: str, schema, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The current-value table: the current values among all increments."""
    return latest_values(read_batches(spark, root, schema).drop(BATCH), keys, order)


def counts_batch(root: str):
    """foreachBatch function for a complete-mode aggregate: write the whole (small)
    counts table with each batch."""
    def apply(batch: DataFrame, epoch: int) -> None:
        write_batch(batch, root, epoch)
    return apply


def load_counts(loads: DataFrame) -> DataFrame:
    """Running rows and value total per source and load month (first day of the month
    of ``loaded_at``); late rows count in their own month. State holds one row per
    source and month."""
    month = F.trunc(F.to_date("loaded_at"), "month")
    return loads.groupBy("source", month.alias("load_month")).agg(
        F.count("*").alias("rows"), F.sum("value").alias("value_sum"))


def workbook_rows(arrivals: DataFrame) -> DataFrame:
    """Parsed cells of every workbook version in a stream of landed files, with the
    version's modification time. Unreadable files keep one row with their error, so
    :func:`ledgerkit.sources.workbooks.quarantine` lists them and
    :func:`ledgerkit.sources.workbooks.sheet_rows` gives the all-text rows."""
    return wb.parse_workbooks(arrivals.filter(wb.is_workbook()))


def start_query(df: DataFrame, checkpoint: str, foreach=None, sink: str | None = None,
                mode: str = "append", every: str | None = None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if foreach is not None:
        w = w.foreachBatch(foreach)
        return _trigger(w, every).start()
    return _trigger(w.format("parquet"), every).start(sink)
