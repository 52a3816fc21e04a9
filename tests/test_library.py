"""Library functions that the jobs do not exercise directly."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkit.functions.periods import parse_period, period_end
from ledgerkit.plans import masters
from ledgerkit.sources import workbooks as wb
from ledgerkit.sources.tables import ensure_table, read_table, scan


def test_ensure_table_and_csv_scan(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
    t = ensure_table(spark, "lk_test_templates", schema, replace=True, location=str(tmp_path / "tbl"))
    assert t.schema.fieldNames() == ["id", "name"] and t.count() == 0
    csv = tmp_path / "in.csv"
    csv.write_text("id,name\n1,a\nx,b\n")
    df = scan(spark, str(csv), schema=schema, fmt="csv", header="true", mode="PERMISSIVE")
    assert sorted(((r.id or 0), r.name) for r in df.collect()) == [(0, "b"), (1, "a")]
    spark.sql("DROP TABLE IF EXISTS lk_test_templates")


def test_period_first_layout_and_period_end(spark):
    df = spark.createDataFrame([("0092024",), ("0132024",), ("x",)], "l string")
    got = [tuple(r.p) for r in df.select(parse_period("l", "period_first").alias("p")).collect()]
    assert got == [(2024, 9, "ITM"), (None, None, None), (None, None, None)]
    ends = spark.createDataFrame([(2024, 2, "ITM"), (2024, 1, "ITQ"), (2024, 12, "FY"), (2024, 0, "YTD")],
                                 "y int, p int, t string")
    out = [r.e for r in ends.select(period_end("y", "p", "t").alias("e")).collect()]
    assert [str(x) if x else None for x in out] == ["2024-02-29", "2024-03-31", "2024-12-31", None]


@pytest.fixture(scope="module")
def invoice_cells(spark, sf001):
    files = read_table(spark, sf001, "landed_files").filter(wb.is_workbook())
    return wb.parse_workbooks(wb.latest_versions(files)).persist()


def test_sheet_table_checks_types_and_required(spark, invoice_cells):
    schema = T.StructType([T.StructField("document", T.StringType(), False),
                           T.StructField("net_total", T.DecimalType(26, 6), True)])
    headers = {"Document": "document", "Net total": "net_total"}
    bad = masters.sheet_violations(invoice_cells, "Invoices", headers, schema)
    assert bad.filter(F.col("check") == "type").count() == 0
    loose = T.StructType([T.StructField("document", T.StringType()), T.StructField("net_total", T.DecimalType(26, 6))])
    typed = masters.sheet_table(invoice_cells, "Invoices", headers, loose)
    assert dict(typed.dtypes)["net_total"] == "decimal(26,6)"
    strict = T.StructType([T.StructField("document", T.StringType()),
                           T.StructField("net_total", T.DecimalType(26, 6), False)])
    with pytest.raises(masters.InvoiceChecksFailed):
        masters.sheet_table(invoice_cells, "Invoices", headers, strict)


def test_load_invoices_blocked_by_checks(spark, invoice_cells, tmp_path):
    with pytest.raises(masters.InvoiceChecksFailed):
        masters.load_invoices(invoice_cells, str(tmp_path / "inv"))
    assert not (tmp_path / "inv").exists()


def test_require_files(spark, sf001):
    files = read_table(spark, sf001, "landed_files")
    some = files.select("path").first().path
    masters.require_files(files, [some])
    with pytest.raises(FileNotFoundError):
        masters.require_files(files, [some, "landing/missing.xlsx"])
