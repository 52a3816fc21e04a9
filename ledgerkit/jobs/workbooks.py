"""Workbook jobs over the landed files: manifest, sheet ingestion, header cleaning,
invoice consolidation and master-data validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.text import clean_name
from ledgerkit.plans import masters
from ledgerkit.sources import workbooks as wb
from ledgerkit.sources.tables import read_table


def _cells(spark, base_dir):
    files = read_table(spark, base_dir, "landed_files").filter(wb.is_workbook())
    return wb.parse_workbooks(wb.latest_versions(files))


def file_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed file version with name, stem, extension and workbook flag."""
    return wb.file_manifest(read_table(spark, base_dir, "landed_files").drop("content"))


def workbook_sheet_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sheet of the latest version of each landed workbook as all-text rows."""
    return wb.sheet_rows(_cells(spark, base_dir)).drop("modification_time")


def clean_header_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct workbook header texts and their cleaned column names."""
    cells = _cells(spark, base_dir)
    headers = cells.filter(F.col("error").isNull() & (F.col("row_no") == 0) & F.col("header").isNotNull()) \
        .select("header").distinct()
    return headers.select("header", clean_name("header").alias("clean_name"))


def workbook_consolidate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices sheets of all landed workbooks combined and tagged by landing folder."""
    return masters.consolidate(_cells(spark, base_dir))


def master_data_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every failing invoice record and check, reported before any load."""
    return masters.invoice_violations(_cells(spark, base_dir))


FILE_MANIFEST_SQL = """
SELECT path, modification_time, length, name AS file_name, split_part(name, '.', 1) AS stem,
  CASE WHEN strpos(name, '.') > 0 THEN regexp_extract(name, '\\.([^.]*)$', 1) END AS extension,
  COALESCE(regexp_extract(name, '\\.([^.]*)$', 1) IN ('xlsx', 'xlsm') AND strpos(name, '.') > 0, FALSE)
    AND NOT starts_with(name, '~$') AS is_workbook
FROM (SELECT *, regexp_extract(path, '[^/]*$') AS name FROM landed_files)"""


def workbook_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest landed workbook versions that cannot be read, with the reader's error."""
    return wb.quarantine(_cells(spark, base_dir))
