"""The invoice master: typed records of all master workbooks, loaded workbook by workbook.

Each workbook is accepted or rejected as a whole. Those that pass every check are merged into
the master table; the others are quarantined with all their faults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.periods import ntz
from ledgerkit.operators.merge import merge
from ledgerkit.operators.temporal import latest_per_key
from ledgerkit.plans.masters import INVOICE_HEADERS, INVOICE_SHEET, record_faults
from ledgerkit.session import checkpoint_root
from ledgerkit.sources import workbooks as wb

MASTER_HEADERS = INVOICE_HEADERS | {"Booked on": "booked_on", "Paid": "is_paid"}
MASTER_KEY = ["document", "tax_id", "variant"]
# Day numbers of workbooks count from this date; the last one is the end of year 9999.
DAY_ZERO, LAST_DAY = dt.date(1899, 12, 30), 2_958_465


def read_cells(files: DataFrame) -> DataFrame:
    """Cells of the latest version of every workbook, decoded once and kept in the checkpoint
    folder for the steps that follow."""
    checkpoint_root(files.sparkSession)
    return wb.parse_workbooks(wb.latest_versions(files.filter(wb.is_workbook()))).checkpoint()


def checked_records(cells: DataFrame) -> DataFrame:
    """All-text invoice records with their ``faults`` (check and value). Document, tax id and
    variant must occur once in a workbook; the same invoice may stand in several workbooks."""
    records = wb.records(cells, INVOICE_SHEET, MASTER_HEADERS)
    # A sheet holds a million rows at most, so no window grows beyond that.
    same = F.count("*").over(Window.partitionBy("path", *MASTER_KEY))
    return records.withColumn("_same", same).withColumn(
        "faults", record_faults(("unique_invoice", F.col("_same") > 1, "document"))).drop("_same")


def workbook_outcomes(cells: DataFrame, records: DataFrame) -> DataFrame:
    """One row per workbook: ``LOADED``, ``REJECTED`` (a record fails a check) or ``UNREADABLE`` (not
    a workbook, or without the sheet), its records, the failing ones, the rows that it loads and what
    went wrong. Each row depends on its own workbook only."""
    files = cells.groupBy("path", "modification_time").agg(
        F.max("error").alias("_error"), F.coalesce(F.bool_or(F.col("sheet") == INVOICE_SHEET), F.lit(False)).alias("_found"))
    judged = records.groupBy(F.col("path").alias("_path")).agg(
        F.count("*").cast("int").alias("_records"), F.count_if(F.size("faults") > 0).cast("int").alias("_failed"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("faults.check")))).alias("_checks"))
    readable = F.col("_error").isNull() & F.col("_found")
    n, failed = F.coalesce("_records", F.lit(0)), F.coalesce("_failed", F.lit(0))
    status = F.when(~readable, "UNREADABLE").when(failed > 0, "REJECTED").otherwise("LOADED")
    error = (F.when(F.col("_error").isNotNull(), F.concat(F.lit("cannot be read: "), F.col("_error")))
             .when(~F.col("_found"), f"has no sheet {INVOICE_SHEET}")
             .when(failed > 0, F.concat(failed.cast("string"), F.lit(" of "), n.cast("string"), F.lit(" records fail: "),
                                        F.array_join("_checks", ", "))))
    return files.join(judged, F.col("path") == F.col("_path"), "left").select(
        "path", "modification_time", status.alias("status"), F.when(readable, n).alias("records"),
        F.when(readable, failed).alias("failed_records"), F.when(readable & (failed == 0), n).otherwise(0).alias("rows_loaded"),
        error.alias("error"))


def typed_records(records: DataFrame) -> DataFrame:
    """Checked records in the master's types. Day numbers become dates and 1 and 0 truth values;
    anything else in these two columns is null."""
    day = F.when(F.col("booked_on").rlike(r"^[0-9]{1,7}\z"), F.col("booked_on").try_cast("int"))
    return records.select(
        "path", "modification_time", *MASTER_KEY, "source_register", "target_register",
        F.col("net_total").try_cast("decimal(26,6)").alias("net_total"),
        F.when(day <= LAST_DAY, F.date_add(F.lit(DAY_ZERO), day)).alias("booked_on"),
        F.when(F.col("is_paid") == "1", True).when(F.col("is_paid") == "0", False).alias("is_paid"))


def merge_invoices(master: DataFrame, typed: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """The master with the typed records merged in: matching invoices take all other columns, new
    ones are added, the rest stays. An invoice of several workbooks comes from the latest one, then
    from the one with the greatest path."""
    rows = latest_per_key(typed, MASTER_KEY, ["modification_time", "path"]).withColumn("updated_at", ntz(loaded_at))
    values = {c: F.col(f"src.{c}") for c in master.columns}
    return merge(master, rows, MASTER_KEY, update={c: v for c, v in values.items() if c not in MASTER_KEY},
                 insert=values, check_duplicates=False)


def load_master(files: DataFrame, master: DataFrame, root: str, loaded_at: dt.datetime) -> DataFrame:
    """Load all workbooks and return the new master table. Under ``root`` are written: ``outcomes``, one
    row per workbook; ``quarantine``, every fault of the rejected ones; ``typed``, the records that
    passed; and ``master``. The given master is only read, and the checks come before the merge."""
    spark = files.sparkSession
    cells = read_cells(files)
    records = checked_records(cells).checkpoint()
    outcomes = workbook_outcomes(cells, records)
    outcomes.write.parquet(f"{root}/outcomes")
    accepted = spark.read.parquet(f"{root}/outcomes").where("status = 'LOADED'").select("path")
    faulty = records.select("path", "row_no", F.explode("faults").alias("_f")).select("path", "row_no", "_f.*")
    faulty.write.parquet(f"{root}/quarantine")
    typed_records(records.join(accepted, "path", "left_semi")).write.parquet(f"{root}/typed")
    merge_invoices(master, spark.read.parquet(f"{root}/typed"), loaded_at).write.parquet(f"{root}/master")
    return spark.read.parquet(f"{root}/master")


def load_log(outcomes: DataFrame, started_at: dt.datetime, ended_at: dt.datetime) -> DataFrame:
    """The log of a load: start, end and rows of each workbook, and a row with a null path for the
    total. All workbooks are loaded by one distributed job, so they share its start and end."""
    rows = outcomes.select("path", "status", "rows_loaded").unionByName(
        outcomes.agg(F.sum("rows_loaded").alias("rows_loaded")), allowMissingColumns=True)
    return rows.withColumns({"started_at": ntz(started_at), "ended_at": ntz(ended_at)})
