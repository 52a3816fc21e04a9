"""The invoice load against a plain reading of the same workbooks, and on small workbooks built here."""

import datetime as dt
import io
import re
import zipfile
from collections import Counter
from decimal import Decimal
from xml.sax.saxutils import escape

import pyarrow.parquet as pq
import pytest

from ledgerkit.jobs import invoices as jobs
from ledgerkit.plans import invoices, masters
from ledgerkit.sources import workbooks as wb
from ledgerkit.sources.xlsx import read_sheets

HEADER = ["Document", "Tax ID", "Variant", "Source register", "Target register", "Net total", "Booked on", "Paid"]
GOOD = ["D1", "T1", "V1", "REG01", "REG12", "10.5", "45658", "1"]
STAMP = dt.datetime(2026, 1, 1)


def workbook(rows, sheet="Invoices"):
    """A made-up workbook with one sheet; None leaves a cell out."""
    lines = ["<row>" + "".join(f'<c r="{chr(65 + i)}{n}" t="inlineStr"><is><t>{escape(v)}</t></is></c>'
                               for i, v in enumerate(row) if v is not None) + "</row>" for n, row in enumerate(rows, 1)]
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}"><sheets><sheet name="{sheet}"/></sheets></workbook>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(lines)}</sheetData></worksheet>')
    return out.getvalue()


def changed(**cells):
    row = list(GOOD)
    for at, value in cells.items():
        row[int(at[1:])] = value
    return row


def expected(base):
    """Outcome of each workbook and the master after the load, by plain loops."""
    latest = {}
    for f in pq.read_table(f"{base}/master_workbooks.parquet").to_pylist():
        if f["path"] not in latest or f["modification_time"] > latest[f["path"]]["modification_time"]:
            latest[f["path"]] = f
    master = {(r["document"], r["tax_id"], r["variant"]): r for r in pq.read_table(f"{base}/invoice_master.parquet").to_pylist()}
    outcomes = {}
    for f in sorted(latest.values(), key=lambda f: (f["modification_time"], f["path"])):
        try:
            rows = dict(read_sheets(f["content"]))["Invoices"]
        except Exception:
            outcomes[f["path"]] = ("UNREADABLE", None, None, 0)
            continue
        column = {text: i for i, text in rows[0].items()}
        records = [[None if r.get(column[h]) == "NULL" else r.get(column[h]) for h in HEADER] for r in rows[1:]]
        keys = Counter(tuple(r[:3]) for r in records)
        failed = sum(r[0] is None or r[1] is None or r[2] not in ("V1", "V2", "V3") or keys[tuple(r[:3])] > 1
                     or any(not re.fullmatch("REG(0[1-9]|1[0-2])", g or "") for g in r[3:5])
                     or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", r[5] or "") for r in records)
        outcomes[f["path"]] = ("REJECTED", len(records), failed, 0) if failed else ("LOADED", len(records), 0, len(records))
        for r in records if not failed else []:
            day = r[6] and dt.date(1899, 12, 30) + dt.timedelta(int(r[6]))
            master[tuple(r[:3])] = dict(zip(["document", "tax_id", "variant", "source_register", "target_register"], r),
                                        net_total=Decimal(r[5]), booked_on=day, is_paid={"1": True, "0": False}.get(r[7]),
                                        updated_at=STAMP)
    return outcomes, master


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_load_matches_plain_reading(spark, request, where):
    base = request.getfixturevalue(where)
    outcomes, master = expected(base)
    audit = jobs.invoice_load_audit(spark, base).collect()
    assert {r.path: (r.status, r.records, r.failed_records, r.rows_loaded) for r in audit} == outcomes
    assert len(audit) == len(outcomes) and all((r.error is None) == (r.status == "LOADED") for r in audit)
    loaded = jobs.invoice_typed_load(spark, base).collect()
    assert len(loaded) == len(master)
    assert {(r.document, r.tax_id, r.variant): r.asDict() for r in loaded} == master


CASES = {  # made-up workbooks and the checks they fail
    "good": ([GOOD, changed(c2="V2", c6="x", c7="yes")], set()),
    "no_document": ([changed(c0=None)], {"document_required"}),
    "null_tax_id": ([changed(c1="NULL")], {"tax_id_required"}),
    "repeated": ([GOOD, GOOD], {"unique_invoice"}),
    "register": ([changed(c3="REG13"), changed(c2="V2", c4=None)], {"source_register_domain", "target_register_domain"}),
    "total": ([changed(c5="12\n"), changed(c2="v1", c5=None)], {"net_total_numeric", "net_total_required", "variant_domain"}),
    "empty": ([], set()),
}


@pytest.fixture(scope="module")
def files(spark):
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    rows = [(f"site/{name}.xlsx", early, workbook([HEADER, *lines])) for name, (lines, _) in CASES.items()]
    rows += [("site/good.xlsx", dt.datetime(2024, 1, 1), workbook([HEADER, changed(c0="OLD")])),
             ("site/z_later.xlsx", late, workbook([HEADER, changed(c5="99"), changed(c0="D2", c6=None)])),
             ("site/cut.xlsx", early, workbook([HEADER, GOOD])[:200]), ("site/other.xlsx", early, workbook([HEADER, GOOD], "Notes")),
             ("site/~$good.xlsx", early, b""), ("site/read.txt", early, b"no workbook")]
    return spark.createDataFrame([(p, t, len(c), c) for p, t, c in rows], "path string, modification_time timestamp_ntz, length long, content binary")


def test_one_bad_record_rejects_only_its_workbook(spark, files, tmp_path):
    master = spark.createDataFrame([("D1", "T1", "V1", None, None, None, None, None, STAMP), ("D9", "T", "V1", None, None, None, None, None, None)],
                                   "document string, tax_id string, variant string, source_register string, target_register string, "
                                   "net_total decimal(26,6), booked_on date, is_paid boolean, updated_at timestamp_ntz")
    new = invoices.load_master(files, master, str(tmp_path / "a"), STAMP)
    rows = {(r.document, r.variant): (r.net_total, r.booked_on, r.is_paid) for r in new.collect()}
    day = dt.date(2025, 1, 1)
    assert rows == {("D1", "V1"): (99, day, True), ("D1", "V2"): (Decimal("10.5"), None, None), ("D2", "V1"): (Decimal("10.5"), None, True),
                    ("D9", "V1"): (None, None, None)}
    outcomes = {r.path[5:-5]: r.status for r in spark.read.parquet(str(tmp_path / "a/outcomes")).collect()}
    assert outcomes == {name: "REJECTED" if faults else "LOADED" for name, (_, faults) in CASES.items()} | {
        "z_later": "LOADED", "cut": "UNREADABLE", "other": "UNREADABLE"}
    faults = spark.read.parquet(str(tmp_path / "a/quarantine")).collect()
    assert {name: {f.check for f in faults if f.path == f"site/{name}.xlsx"} for name in CASES} == {n: f for n, (_, f) in CASES.items()}
    again = invoices.load_master(files, new, str(tmp_path / "b"), STAMP)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, new.collect()))


def test_required_values_are_reported(spark, files):
    found = masters.invoice_violations(wb.parse_workbooks(wb.latest_versions(files.filter(wb.is_workbook())))).collect()
    assert {(r.path, r.row_no) for r in found if r.check == "document_required"} == {("site/no_document.xlsx", 1)}
    assert {(r.path, r.row_no) for r in found if r.check == "tax_id_required"} == {("site/null_tax_id.xlsx", 1)}
    assert {(r.path, r.value) for r in found if r.check == "net_total_numeric"} == {("site/total.xlsx", "12\n")}


def test_stored_sheets_read_back(spark, files, tmp_path):
    masters.ingest_workbooks(files, str(tmp_path / "sheets"), str(tmp_path / "quarantine"))
    table = wb.read_sheet_table(spark, str(tmp_path / "sheets"), "TEST_z_later_Invoices").orderBy("ID_COL").collect()
    assert [(r.ID_COL, r.DOCUMENT, r.NET_TOTAL, r.FILENAME) for r in table] == [(1, "D1", "99", "z_later"), (2, "D2", "10.5", "z_later")]
