"""Run logs: start, end, duration and rows written for each step of a job."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkit.functions.text import concat_skip_nulls, elapsed_hms, elapsed_seconds
from ledgerkit.sources.tables import ensure_table

LOG_SCHEMA = "job string, step string, started_at timestamp_ntz, ended_at timestamp_ntz, rows bigint, target string"


def logged_write(spark: SparkSession, job: str, step: str, write: Callable[[], str],
                 counted: Column | None = None) -> DataFrame:
    """Run ``write`` (which writes a table and returns its location), then count the
    written rows from the files, or those for which ``counted`` is true. Returns one log
    row with start, end, H:MM:SS duration and row count."""
    start = dt.datetime.now()
    target = write()
    rows = None
    if target:
        written = spark.read.parquet(target)
        rows = (written if counted is None else written.where(counted)).count()
    end = dt.datetime.now()
    log = spark.createDataFrame([(job, step, start, end, rows, target)], LOG_SCHEMA)
    secs = F.timestamp_diff("SECOND", F.date_trunc("second", "started_at"), F.date_trunc("second", "ended_at"))
    return log.withColumn("duration", elapsed_hms(secs))


def append_log(log: DataFrame, path: str) -> None:
    """Append run-log rows to the log table at ``path``."""
    log.write.mode("append").parquet(path)


MESSAGE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("category", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()), T.StructField("return_status", T.IntegerType()),
    T.StructField("message", T.StringType())])


def run_messages(runs: DataFrame) -> DataFrame:
    """One message for each finished run: rows and elapsed time, or the error text if the run's log
    text starts with ``error`` in any case. ``return_status`` is 1, or 0 for failed runs."""
    failed = F.coalesce(F.lower("log_text").startswith("error"), F.lit(False))
    done = concat_skip_nulls(F.lit("Process Completed. | Inserted Rows: "), F.col("rows_loaded").cast("string"),
                             F.lit(" | Elapsed time: "), elapsed_hms(elapsed_seconds("started_at", "ended_at")))
    return runs.where(F.col("ended_at").isNotNull()).select(
        "run_id", "category", F.col("ended_at").alias("logged_at"), F.when(failed, 0).otherwise(1).alias("return_status"),
        F.concat("process_name", F.lit(": "), F.when(failed, F.col("log_text")).otherwise(done)).alias("message"))


def publish_messages(messages: DataFrame, table: str, location: str) -> DataFrame:
    """Append messages to the typed log table, which is created at ``location`` if absent. Runs that
    already have a message are left out, so the step can be repeated."""
    known = ensure_table(messages.sparkSession, table, MESSAGE_SCHEMA, location=location)
    new = messages.join(known.select("run_id"), "run_id", "left_anti")
    new.select(*MESSAGE_SCHEMA.fieldNames()).write.insertInto(table)
    return messages.sparkSession.table(table)
