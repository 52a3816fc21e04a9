"""Distributed workbook ingestion: landed files -> one all-text row per sheet record
and header cell, parsed on the executors (one workbook per task call, files spread
across partitions), never on the driver."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.text import clean_name
from ledgerkit.operators.joins import checked_broadcast, join_on_keys
from ledgerkit.session import bound_batches
from ledgerkit.sources import xlsx
from ledgerkit.sources.xlsx import read_sheets

CELL_SCHEMA = ("path string, modification_time timestamp_ntz, sheet string, row_no int, "
               "col int, header string, cell string, error string")
# Cells that a task gathers before it hands them on.
CELLS_PER_BATCH = 10_000


def file_name(path: Column | str = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def file_manifest(files: DataFrame) -> DataFrame:
    """Name, stem (before the first dot), extension (after the last dot, NULL without a
    dot) and workbook flag (``xlsx``/``xlsm`` exactly, not a ``~$`` lock file) per file.
    Reads no file content."""
    name = file_name()
    ext = F.when(F.instr(name, ".") > 0, F.substring_index(name, ".", -1))
    return files.select(
        "path", "modification_time", "length", name.alias("file_name"),
        F.substring_index(name, ".", 1).alias("stem"), ext.alias("extension"),
        (F.coalesce(ext.isin("xlsx", "xlsm"), F.lit(False)) & ~name.startswith("~$")).alias("is_workbook"))


def is_workbook(path: Column | str = "path") -> Column:
    name = file_name(path)
    return (name.endswith(".xlsx") | name.endswith(".xlsm")) & ~name.startswith("~$")


def latest_versions(files: DataFrame) -> DataFrame:
    """The latest landed version of each path, found from paths and times alone, so that file
    contents stay out of the shuffle as long as the list of files is small enough to send around."""
    latest = files.groupBy("path").agg(F.max("modification_time").alias("modification_time"))
    return join_on_keys(files.select("path", "modification_time", "content"), checked_broadcast(latest),
                        ["path", "modification_time"], "left_semi", null_safe=False)


def _workbook_cells(path: str, mtime: dt.datetime, content: bytes) -> Iterator[tuple]:
    """Rows of ``CELL_SCHEMA`` for one workbook."""
    try:
        sheets = list(read_sheets(content))
    except Exception as exc:
        yield path, mtime, None, None, None, None, None, f"{type(exc).__name__}: {exc}"
        return
    for sheet, rows in sheets:
        if not rows:  # an empty sheet still shows that it is there
            yield path, mtime, sheet, 0, None, None, None, None
            continue
        header = rows[0]
        for col, text in header.items():
            yield path, mtime, sheet, 0, col, text, text, None
        for n, row in enumerate(rows[1:], start=1):
            for col, text in header.items():
                cell = row.get(col)
                yield path, mtime, sheet, n, col, text, None if cell == "NULL" else cell, None


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells in batches of at most ``CELLS_PER_BATCH``, so that a task holds the cells of a few
    workbooks, however many files reach it at once."""
    for batch in batches:
        path, mtime = batch.schema.field("path"), batch.schema.field("modification_time")
        text = path.type
        schema = pa.schema([path, mtime, ("sheet", text), ("row_no", pa.int32()), ("col", pa.int32()),
                            ("header", text), ("cell", text), ("error", text)])
        files = zip(*[batch.column(c) for c in ("path", "modification_time", "content")])
        cells = chain.from_iterable(_workbook_cells(*[v.as_py() for v in file]) for file in files)
        while part := list(islice(cells, CELLS_PER_BATCH)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _ship_by_value() -> None:
    """Send the decoder to the Python workers inside the task closure, so executors do
    not need this package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(xlsx)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_workbooks(files: DataFrame) -> DataFrame:
    """Cells of every sheet of each ``(path, modification_time, content)`` row: header
    cells at ``row_no`` 0, then one row per record and header cell (the text ``NULL``
    and absent cells become NULL, empty text stays empty). A file that cannot be read
    yields one row with its ``error`` set and no cells. Files reach a task a few megabytes at a
    time, or one by one when they are larger."""
    _ship_by_value()
    bound_batches(files.sparkSession)
    return files.select("path", "modification_time", "content").mapInArrow(_parse_batches, CELL_SCHEMA)


def sheet_rows(cells: DataFrame) -> DataFrame:
    """Parsed records as the all-text long table: stem, cleaned table and column names."""
    stem = F.substring_index(file_name(), ".", 1)
    table = clean_name(F.concat(F.lit("TEST_"), stem, F.lit("_"), F.col("sheet")), style="table")
    return cells.filter(F.col("error").isNull() & (F.col("row_no") > 0)).select(
        "path", "modification_time", stem.alias("file_stem"), "sheet", table.alias("table_name"), "row_no",
        clean_name("header", style="header").alias("column_name"), "cell")


def quarantine(cells: DataFrame) -> DataFrame:
    """Files that could not be read as workbooks, with their error."""
    return cells.filter(F.col("error").isNotNull()).select("path", "modification_time", "error")


def records(cells: DataFrame, sheet: str, headers: dict[str, str]) -> DataFrame:
    """Wide records of one sheet: one column per wanted header text (``headers`` maps
    header text -> output column), NULL when the sheet lacks it."""
    rows = cells.filter(F.col("error").isNull() & (F.col("sheet") == sheet) & (F.col("row_no") > 0))
    return rows.groupBy("path", "modification_time", "row_no").agg(*[
        F.max(F.when(F.col("header") == h, F.col("cell"))).alias(c) for h, c in headers.items()])


def write_sheet_tables(rows: DataFrame, root: str) -> None:
    """Store the all-text rows with one partition per sheet table (``table_name``),
    replacing only the sheets present in ``rows``: each sheet's table is overwritten
    as a whole, others are kept."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("table_name").parquet(root))


def read_sheet_table(spark, root: str, table_name: str) -> DataFrame:
    """One stored sheet as a wide all-text table: a row per record, a column per header
    (plus ``ID_COL``, the record number, and ``FILENAME``, the file stem). The header
    list is read from the sheet's own rows, so the pivot never scans other sheets."""
    long = spark.read.parquet(root).filter(F.col("table_name") == table_name)
    headers = [r.column_name for r in long.select("column_name").distinct().orderBy("column_name").collect()]
    wide = long.groupBy("path", "file_stem", "row_no").agg(*[
        F.max(F.when(F.col("column_name") == h, F.col("cell"))).alias(h) for h in headers])
    return wide.select(*headers, F.col("row_no").alias("ID_COL"), F.col("file_stem").alias("FILENAME"))
