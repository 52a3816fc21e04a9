"""Invoice master jobs over the sites' master workbooks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.plans import invoices
from ledgerkit.plans.runlog import append_log
from ledgerkit.session import work_path
from ledgerkit.sources.tables import read_table

LOADED_AT = dt.datetime(2026, 1, 1)


def invoice_typed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The invoice master after the records of all sound workbooks were merged into it."""
    return invoices.load_master(read_table(spark, base_dir, "master_workbooks"), read_table(spark, base_dir, "invoice_master"),
                                work_path(spark, "invoice_load"), LOADED_AT)


def invoice_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of each master workbook: loaded, rejected or unreadable, with row counts."""
    start, root = dt.datetime.now(), work_path(spark, "invoice_audit")
    cells = invoices.read_cells(read_table(spark, base_dir, "master_workbooks"))
    invoices.workbook_outcomes(cells, invoices.checked_records(cells)).write.parquet(f"{root}/outcomes")
    outcomes = spark.read.parquet(f"{root}/outcomes")
    append_log(invoices.load_log(outcomes, start, dt.datetime.now()), f"{root}/log")
    return outcomes
