"""Minimal reader for the cells of Office Open XML workbooks (.xlsx / .xlsm).

Runs inside Spark tasks (one workbook per call). It reads only what an all-text load
needs: sheet names in workbook order, shared and inline strings, and the stored text
of every cell (numbers, booleans, errors and cached formula results as written).
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree as ET

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Z]+)(\d*)$")


def _column_index(ref: str) -> int | None:
    m = _REF.match(ref or "")
    if not m:
        return None
    n = 0
    for ch in m.group(1):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """Text of a string item: its own or that of its runs, without phonetic hints."""
    return "".join(t.text or "" for part in (node, *node.findall(f"{_MAIN}r")) for t in part.findall(f"{_MAIN}t"))


def _sheet_targets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = {}
    if "xl/_rels/workbook.xml.rels" in z.namelist():
        for rel in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).iter(f"{_PKG_REL}Relationship"):
            rels[rel.get("Id")] = rel.get("Target")
    out = []
    for i, sheet in enumerate(wb.iter(f"{_MAIN}sheet")):
        target = rels.get(sheet.get(f"{_REL}id"), f"worksheets/sheet{i + 1}.xml")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((sheet.get("name"), path))
    return out


def read_sheets(content: bytes):
    """Yield ``(sheet_name, rows)`` per sheet; ``rows`` is a list of rows in sheet order,
    each a dict from 0-based column index to the cell's stored text. Raises on a file
    that is not a readable workbook."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si")]
    for name, path in _sheet_targets(z):
        root = ET.fromstring(z.read(path))
        rows = []
        for row in root.iter(f"{_MAIN}row"):
            cells = {}
            nxt = 0
            for c in row.iter(f"{_MAIN}c"):
                idx = _column_index(c.get("r"))
                idx = nxt if idx is None else idx
                nxt = idx + 1
                kind = c.get("t")
                if kind == "inlineStr":
                    is_node = c.find(f"{_MAIN}is")
                    cells[idx] = _text(is_node) if is_node is not None else ""
                    continue
                v = c.find(f"{_MAIN}v")
                if v is None:
                    continue
                raw = v.text or ""
                cells[idx] = shared[int(raw)] if kind == "s" else raw
            rows.append(cells)
        yield name, rows
