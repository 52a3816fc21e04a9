"""The workbook cell reader on workbooks built here (made up for the test): shared and
inline strings, numbers, booleans, cached formula results, sparse cells and a sheet
stored under a non-default name."""

import io
import zipfile

import pandas as pd
import pytest

from ledgerkit.sources import workbooks as wb
from ledgerkit.sources.xlsx import read_sheets

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def build_workbook() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {REL}><sheets>'
                   '<sheet name="Data" sheetId="1" r:id="rId7"/><sheet name="Empty" sheetId="2" r:id="rId8"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId7" Target="worksheets/data.xml"/>'
                   '<Relationship Id="rId8" Target="/xl/worksheets/empty.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {NS}><si><t>Name</t></si><si><r><t>Net </t></r><r><t>total</t></r></si>'
                   '<si><t>alpha</t></si></sst>')
        z.writestr("xl/worksheets/data.xml", f'<worksheet {NS}><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="D1" t="inlineStr"><is><t>Flag</t></is></c></row>'
                   '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>12.5</v></c><c r="D2" t="b"><v>1</v></c></row>'
                   '<row r="4"><c r="A4" t="inlineStr"><is><t>NULL</t></is></c><c r="B4" t="str"><f>B2*2</f><v>25</v></c>'
                   '<c r="D4" t="inlineStr"><is><t></t></is></c></row>'
                   '</sheetData></worksheet>')
        z.writestr("xl/worksheets/empty.xml", f'<worksheet {NS}><sheetData/></worksheet>')
    return buf.getvalue()


def test_read_sheets_cells():
    sheets = dict(read_sheets(build_workbook()))
    assert sheets["Empty"] == []
    rows = sheets["Data"]
    assert rows[0] == {0: "Name", 1: "Net total", 3: "Flag"}
    assert rows[1] == {0: "alpha", 1: "12.5", 3: "1"}
    assert rows[2] == {0: "NULL", 1: "25", 3: ""}


def test_parse_on_spark(spark):
    files = spark.createDataFrame(pd.DataFrame({
        "path": ["in/book.v1.xlsx", "in/bad.xlsx"], "modification_time": pd.to_datetime(["2025-01-01", "2025-01-02"]),
        "content": [build_workbook(), b"not a zip"]}))
    cells = wb.parse_workbooks(files.withColumn("modification_time", files.modification_time.cast("timestamp_ntz")))
    rows = {(r.row_no, r.column_name): r.cell for r in wb.sheet_rows(cells).collect()}
    assert rows == {(1, "NAME"): "alpha", (1, "NET_TOTAL"): "12.5", (1, "FLAG"): "1",
                    (2, "NAME"): None, (2, "NET_TOTAL"): "25", (2, "FLAG"): ""}
    assert {r.table_name for r in wb.sheet_rows(cells).collect()} == {"TEST_book_Data"}
    assert [r.path for r in wb.quarantine(cells).collect()] == ["in/bad.xlsx"]


@pytest.mark.parametrize("name, ok", [("a.xlsx", True), ("a.XLSX", False), ("~$a.xlsx", False), ("a.xlsm", True)])
def test_is_workbook(spark, name, ok):
    df = spark.createDataFrame([(f"x/{name}",)], "path string")
    assert df.select(wb.is_workbook().alias("w")).first().w is ok
