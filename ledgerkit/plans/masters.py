"""Invoice master data from landed workbooks: validation before load, typed load, and
consolidation of the Invoices sheet of many files tagged by landing folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.operators.joins import join_on_keys
from ledgerkit.session import checkpoint_root
from ledgerkit.sources import workbooks as wb

INVOICE_SHEET = "Invoices"
# Header texts of the invoice sheet and the columns they load into.
INVOICE_HEADERS = {"Document": "document", "Tax ID": "tax_id", "Variant": "variant",
                   "Source register": "source_register", "Target register": "target_register",
                   "Net total": "net_total"}
VARIANTS = ["V1", "V2", "V3"]
REGISTERS = [f"REG{i:02d}" for i in range(1, 13)]
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


class InvoiceChecksFailed(RuntimeError):
    """Raised instead of loading when any invoice record fails a check."""


def invoice_records(cells: DataFrame) -> DataFrame:
    """One wide all-text row per record of the Invoices sheets."""
    return wb.records(cells, INVOICE_SHEET, INVOICE_HEADERS)


def consolidate(cells: DataFrame) -> DataFrame:
    """Invoice records of all files tagged by landing folder (the path up to its last
    ``/``); unreadable files contribute nothing (see :func:`skipped_files`)."""
    rec = invoice_records(cells)
    tag = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    return rec.select(tag.alias("tag"), "path", "row_no", *INVOICE_HEADERS.values())


def skipped_files(cells: DataFrame) -> DataFrame:
    """Unreadable workbooks, listed with their error as a warning."""
    return wb.quarantine(cells)


def require_files(files: DataFrame, expected: list[str]) -> None:
    """Fail when an expected workbook path has not landed at all."""
    spark = files.sparkSession
    want = spark.createDataFrame([(p,) for p in expected], "path string")
    missing = [r.path for r in want.join(files.select("path"), "path", "left_anti").collect()]
    if missing:
        raise FileNotFoundError(f"expected workbooks missing: {missing}")


def invoice_violations(cells: DataFrame) -> DataFrame:
    """Every failing record and check: missing document and tax ids, document numbers that
    occur twice across all files, variants and registers outside their lists, and missing or
    non-numeric net totals. Comparisons are exact (case-sensitive, untrimmed). The records are
    written to the checkpoint folder first, so that each workbook is decoded once."""
    checkpoint_root(cells.sparkSession)
    rec = invoice_records(cells).checkpoint()
    dup = (rec.filter(F.col("document").isNotNull()).groupBy("document").agg(F.count("*").alias("_n"))
           .filter(F.col("_n") > 1).select("document"))
    uniq = join_on_keys(rec, dup, ["document"], "left_semi", null_safe=False).select(
        F.lit("unique_document").alias("check"), "path", "row_no", F.col("document").alias("value"))

    row_checks = (rec.select("path", "row_no", F.explode(record_faults()).alias("_c"))
                  .select("_c.check", "path", "row_no", "_c.value"))
    return uniq.unionByName(row_checks)


def record_faults(*more: tuple[str, Column, str]) -> Column:
    """The checks that an invoice record fails by itself, as an array of check and value; ``more``
    gives further ones as name, failing condition and column."""
    def outside(col, allowed):
        return F.col(col).isNull() | ~F.col(col).isin(allowed)

    net = F.col("net_total")
    checks = [
        ("document_required", F.col("document").isNull(), "document"),
        ("tax_id_required", F.col("tax_id").isNull(), "tax_id"),
        ("variant_domain", outside("variant", VARIANTS), "variant"),
        ("source_register_domain", outside("source_register", REGISTERS), "source_register"),
        ("target_register_domain", outside("target_register", REGISTERS), "target_register"),
        ("net_total_required", net.isNull(), "net_total"),
        ("net_total_numeric", net.isNotNull() & ~net.rlike(DECIMAL_TEXT), "net_total"),
        *more]
    return F.filter(F.array(*[F.when(failed, F.struct(F.lit(name).alias("check"), F.col(col).alias("value")))
                              for name, failed, col in checks]), lambda c: c.isNotNull())


def typed_invoices(rec: DataFrame) -> DataFrame:
    return rec.select("path", "row_no", *[c for c in INVOICE_HEADERS.values() if c != "net_total"],
                      F.col("net_total").cast("decimal(26,6)").alias("net_total"))


def load_invoices(cells: DataFrame, path: str) -> DataFrame:
    """Truncate and load the typed invoice table only when no record fails a check;
    otherwise raise with the number of violations (all of them are reported by
    :func:`invoice_violations`). Returns the loaded table."""
    failing = invoice_violations(cells).limit(1).count()
    if failing:
        raise InvoiceChecksFailed("invoice checks failed; nothing was loaded")
    typed_invoices(invoice_records(cells)).write.mode("overwrite").parquet(path)
    return cells.sparkSession.read.parquet(path)


def sheet_violations(cells: DataFrame, sheet: str, headers: dict[str, str], schema) -> DataFrame:
    """Checks of one named sheet against the typed table it loads into: a required
    (non-nullable) column with no value, or a value that does not convert to the column's
    type. One row per failing record and column, all in one pass."""
    rec = wb.records(cells, sheet, headers)
    checks = []
    for field in schema.fields:
        if field.name not in rec.columns:
            continue
        c = F.col(field.name)
        if not field.nullable:
            checks.append(F.when(c.isNull(), F.struct(F.lit(field.name).alias("column_name"),
                                                      F.lit("required").alias("check"), c.alias("value"))))
        if field.dataType.simpleString() != "string":
            bad = c.isNotNull() & c.try_cast(field.dataType).isNull()
            checks.append(F.when(bad, F.struct(F.lit(field.name).alias("column_name"),
                                               F.lit("type").alias("check"), c.alias("value"))))
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return rec.select("path", "row_no", F.explode(found).alias("_v")).select("path", "row_no", "_v.*")


def sheet_table(cells: DataFrame, sheet: str, headers: dict[str, str], schema) -> DataFrame:
    """Records of one named sheet cast to ``schema``; raises (loading nothing) when any
    record fails :func:`sheet_violations`."""
    if sheet_violations(cells, sheet, headers, schema).limit(1).count():
        raise InvoiceChecksFailed(f"sheet {sheet} has values that do not fit its table")
    rec = wb.records(cells, sheet, headers)
    return rec.select("path", "row_no", *[F.col(f.name).cast(f.dataType).alias(f.name)
                                          for f in schema.fields if f.name in rec.columns])


def ingest_workbooks(files: DataFrame, sheets_root: str, quarantine_path: str) -> DataFrame:
    """Full workbook ingestion: list the files with stem and extension, parse the latest
    version of each workbook on the executors, replace one all-text table per sheet,
    and quarantine unreadable workbooks with their error. Returns the manifest."""
    manifest = wb.file_manifest(files.drop("content"))
    chosen = files.filter(wb.is_workbook())
    cells = wb.parse_workbooks(wb.latest_versions(chosen)).persist()
    wb.write_sheet_tables(wb.sheet_rows(cells).drop("modification_time"), sheets_root)
    wb.quarantine(cells).write.mode("append").parquet(quarantine_path)
    cells.unpersist()
    return manifest
