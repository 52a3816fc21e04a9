"""Streaming jobs over the landed files and the stream of KPI loads. Each runs its
query on demand (process what is available, then stop) with a checkpoint and sink
under the session's checkpoint folder, and returns the sink as read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.session import work_path
from ledgerkit.sources import workbooks as wb
from ledgerkit.sources.tables import FACT_SCHEMA, NATURAL_KEY, table_path
from ledgerkit.streaming import jobs as sj
from ledgerkit.streaming.batches import BATCH, create_table, read_batches, read_last_batch
from ledgerkit.streaming.sources import table_stream

# Landed files as stored: one row per uploaded file version.
LANDED_SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content binary"
DEDUP_CONTENT = [*NATURAL_KEY, "value", "loaded_at"]
# Of several loads of one key the latest counts, then the highest id.
LATEST_ORDER = ["loaded_at", "entry_id"]
KEYED_COLUMNS = ["entry_id", *NATURAL_KEY, "value", "loaded_at"]


def run_arrival_log(spark: SparkSession, landed: str, root: str, every: str | None = None) -> DataFrame:
    arrivals = table_stream(spark, landed, schema=LANDED_SCHEMA).select("path", "modification_time")
    q = sj.start_arrival_log(arrivals, f"{root}/log", f"{root}/checkpoint", every=every)
    q.awaitTermination()
    return spark.read.parquet(f"{root}/log")


def file_arrival_log_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed file version logged once with its processing time."""
    return run_arrival_log(spark, table_path(base_dir, "landed_files"), work_path(spark, "arrival_log"))


def run_latest_values(spark: SparkSession, loads: str, root: str) -> DataFrame:
    stream = table_stream(spark, loads, schema=FACT_SCHEMA)
    create_table(spark, f"{root}/changes", stream.schema)
    q = sj.start_query(stream, f"{root}/checkpoint",
                       foreach=sj.latest_batch(f"{root}/changes", NATURAL_KEY, LATEST_ORDER))
    q.awaitTermination()
    current = sj.current_from_increments(spark, f"{root}/changes", stream.schema, NATURAL_KEY, LATEST_ORDER)
    return current.select(*KEYED_COLUMNS)


def kpi_latest_values_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current value per natural key maintained from the stream of loads."""
    return run_latest_values(spark, table_path(base_dir, "kpi_entries"), work_path(spark, "latest_values"))


def run_dedup(spark: SparkSession, loads: str, root: str) -> DataFrame:
    stream = table_stream(spark, loads, schema=FACT_SCHEMA)
    firsts = sj.first_arrivals(stream, DEDUP_CONTENT, "entry_id")
    create_table(spark, f"{root}/clean", stream.schema)
    q = sj.start_query(firsts, f"{root}/checkpoint", foreach=sj.increments_batch(f"{root}/clean"), mode="update")
    q.awaitTermination()
    clean = read_batches(spark, f"{root}/clean", stream.schema).drop(BATCH)
    return clean.select(*KEYED_COLUMNS)


def kpi_entries_dedup_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct loaded row passed once (its first load), repeats dropped."""
    return run_dedup(spark, table_path(base_dir, "kpi_entries"), work_path(spark, "dedup"))


def run_load_counts(spark: SparkSession, loads: str, root: str) -> DataFrame:
    counts = sj.load_counts(table_stream(spark, loads, schema=FACT_SCHEMA))
    create_table(spark, f"{root}/counts", counts.schema)
    q = sj.start_query(counts, f"{root}/checkpoint", foreach=sj.counts_batch(f"{root}/counts"), mode="complete")
    q.awaitTermination()
    return read_last_batch(spark, f"{root}/counts", counts.schema)


def source_load_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running row count and value total per source and load month."""
    return run_load_counts(spark, table_path(base_dir, "kpi_entries"), work_path(spark, "load_counts"))


def run_workbook_ingest(spark: SparkSession, landed: str, root: str) -> DataFrame:
    cells = sj.workbook_rows(table_stream(spark, landed, schema=LANDED_SCHEMA))
    q = sj.start_query(cells, f"{root}/checkpoint", sink=f"{root}/cells")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/cells")


def workbook_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each landed workbook version, ingested once as it arrives."""
    cells = run_workbook_ingest(spark, table_path(base_dir, "landed_files"), work_path(spark, "workbook_stream"))
    return wb.sheet_rows(cells)


_KEY = ", ".join(NATURAL_KEY)

KPI_LATEST_VALUES_STREAM_SQL = f"""
SELECT entry_id, {_KEY}, value, loaded_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY {_KEY} ORDER BY loaded_at DESC, entry_id DESC) AS rn FROM kpi_entries)
WHERE rn = 1"""

KPI_ENTRIES_DEDUP_STREAM_SQL = f"""
SELECT entry_id, {_KEY}, value, loaded_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY {_KEY}, value, loaded_at ORDER BY entry_id) AS rn FROM kpi_entries)
WHERE rn = 1"""

SOURCE_LOAD_COUNTS_STREAM_SQL = """
SELECT source, CAST(date_trunc('month', loaded_at) AS DATE) AS load_month, COUNT(*) AS rows, SUM(value) AS value_sum
FROM kpi_entries GROUP BY ALL"""
