"""Workbook jobs checked against a brute-force reading of the same files (regular
expressions over the sheet XML, written only for these tests)."""

import datetime as dt
import io
import re
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerkit.jobs import workbooks as jobs
from ledgerkit.sources import workbooks as wb
from ledgerkit.sources.tables import read_table
from tests.oracle import assert_matches


def brute_force_cells(base):
    rows = pq.read_table(f"{base}/landed_files.parquet").to_pylist()
    latest = {}
    for r in rows:
        name = r["path"].rsplit("/", 1)[-1]
        if not (name.endswith(".xlsx") or name.endswith(".xlsm")) or name.startswith("~$"):
            continue
        if r["path"] not in latest or r["modification_time"] > latest[r["path"]]["modification_time"]:
            latest[r["path"]] = r
    out = []
    for path, r in latest.items():
        try:
            z = zipfile.ZipFile(io.BytesIO(r["content"]))
            wbx = z.read("xl/workbook.xml").decode()
        except Exception:
            continue
        names = re.findall(r'<sheet [^>]*name="([^"]*)"', wbx)
        for i, sheet in enumerate(names, start=1):
            x = z.read(f"xl/worksheets/sheet{i}.xml").decode()
            grid = []
            for row in re.findall(r"<row [^>]*>(.*?)</row>", x):
                cells = {}
                for ref, body in re.findall(r'<c r="([A-Z]+)\d+"[^>]*>(.*?)</c>', row):
                    cells[ref] = re.sub(r"<[^>]+>", "", body)
                grid.append(cells)
            header = grid[0]
            for n, rec in enumerate(grid[1:], start=1):
                for col, text in header.items():
                    cell = rec.get(col)
                    out.append((path, sheet, n, text, None if cell == "NULL" else cell))
    return out


def test_sheet_ingest_matches_brute_force(spark, sf001):
    expected = brute_force_cells(sf001)
    got = jobs.workbook_sheet_ingest(spark, sf001).collect()
    assert len(got) == len(expected)
    exp = {(p, s, n, h.upper().replace(" ", "_")): c for p, s, n, h, c in expected}
    assert {(r.path, r.sheet, r.row_no, r.column_name): r.cell for r in got} == exp
    one = got[0]
    assert one.table_name == re.sub(r"[^A-Za-z0-9]", "_", f"TEST_{one.file_stem}_{one.sheet}")


def test_clean_header_names(spark, sf001):
    got = {r.header: r.clean_name for r in jobs.clean_header_names(spark, sf001).collect()}
    assert got["Tax ID"] == "TAX_ID"
    assert got["KWOTA ŁĄCZNA"] == "KWOTA_LACZNA"
    assert set(got) == {h for _, _, _, h, _ in brute_force_cells(sf001)} | set(got)


def test_consolidate_and_checks(spark, sf001):
    expected = [c for c in brute_force_cells(sf001) if c[1] == "Invoices"]
    recs = {(p, n) for p, _, n, _, _ in expected}
    out = jobs.workbook_consolidate(spark, sf001).collect()
    assert {(r.path, r.row_no) for r in out} == recs
    assert all(r.tag == r.path.rsplit("/", 1)[0] for r in out)
    docs = {}
    for r in out:
        if r.document is not None:
            docs[r.document] = docs.get(r.document, 0) + 1
    bad = jobs.master_data_refresh(spark, sf001).collect()
    dup = {(r.path, r.row_no) for r in bad if r.check == "unique_document"}
    assert dup == {(r.path, r.row_no) for r in out if r.document is not None and docs[r.document] > 1}
    variants = {(r.path, r.row_no) for r in bad if r.check == "variant_domain"}
    assert variants == {(r.path, r.row_no) for r in out if r.variant not in ("V1", "V2", "V3")}


def test_unreadable_files_quarantined(spark, sf001):
    files = read_table(spark, sf001, "landed_files")
    cells = wb.parse_workbooks(files)
    errors = {r.path for r in wb.quarantine(cells).collect()}
    assert any(p.endswith(".csv") for p in errors)


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_file_manifest(spark, request, where):
    base = request.getfixturevalue(where)
    assert_matches(jobs.file_manifest(spark, base), jobs.FILE_MANIFEST_SQL, base)


def test_quarantine_lists_truncated_workbooks(spark, tmp_path, sf001):
    import pyarrow as pa

    # A made-up truncated workbook next to a readable one.
    good = pq.read_table(f"{sf001}/landed_files.parquet").to_pylist()
    good = [r for r in good if r["path"].endswith(".xlsx")][0]
    bad = dict(good, path="landing/x/broken.xlsx", content=good["content"][:100])
    folder = tmp_path / "wh"
    folder.mkdir()
    pq.write_table(pa.Table.from_pylist([good, bad]), str(folder / "landed_files.parquet"))
    got = [(r.path, r.error.split(":")[0]) for r in jobs.workbook_quarantine(spark, str(folder)).collect()]
    assert got == [("landing/x/broken.xlsx", "BadZipFile")]


def test_cells_are_handed_on_while_files_are_read(sf001):
    files = pq.read_table(f"{sf001}/landed_files.parquet", columns=["path", "modification_time", "content"])
    many = pa.concat_tables([files] * 20).combine_chunks().to_batches()
    assert len(many) == 1
    parts = [part.num_rows for part in wb._parse_batches(iter(many))]
    one = sum(part.num_rows for part in wb._parse_batches(iter(files.combine_chunks().to_batches())))
    assert sum(parts) == 20 * one
    assert max(parts) <= 10_000 < sum(parts)


def test_cells_of_one_large_master_workbook_come_in_parts():
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    # A made-up master sheet: a header and 6,000 records of two columns.
    row = '<row><c t="inlineStr"><is><t>{}</t></is></c><c t="inlineStr"><is><t>{}</t></is></c></row>'
    rows = [row.format("Document", "Variant"), *[row.format(f"D{i}", "V1") for i in range(6000)]]
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {main}><sheets><sheet name="Invoices"/></sheets></workbook>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {main}><sheetData>{"".join(rows)}</sheetData></worksheet>')
    file = pa.RecordBatch.from_pylist([{"path": "a.xlsx", "modification_time": dt.datetime(2025, 1, 1), "content": out.getvalue()}])
    parts = list(wb._parse_batches(iter([file])))
    assert [part.num_rows for part in parts] == [10_000, 2002]
    last = parts[-1].to_pylist()[-2]
    assert (last["sheet"], last["row_no"], last["header"], last["cell"]) == ("Invoices", 6000, "Document", "D5999")


def test_files_reach_a_task_a_few_megabytes_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pylist([{"files": batch.num_rows}])

    # Made-up files of one megabyte each, which no reader could open.
    files = spark.range(0, 40, 1, 1).selectExpr(
        "concat(id, '.xlsx') AS path", "timestamp_ntz'2025-01-01' AS modification_time",
        "cast(repeat('x', 1000000) AS binary) AS content")
    assert wb.quarantine(wb.parse_workbooks(files)).count() == 40
    got = [r.files for r in files.mapInArrow(sizes, "files long").collect()]
    assert sum(got) == 40
    assert max(got) <= 10
