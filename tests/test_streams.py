import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerkit.jobs import streams as jobs
from ledgerkit.sources import workbooks as wb
from tests.oracle import assert_matches, normalise

CASES = [
    (jobs.kpi_latest_values_stream, jobs.KPI_LATEST_VALUES_STREAM_SQL),
    (jobs.kpi_entries_dedup_stream, jobs.KPI_ENTRIES_DEDUP_STREAM_SQL),
    (jobs.source_load_counts_stream, jobs.SOURCE_LOAD_COUNTS_STREAM_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, job, sql, where):
    base = request.getfixturevalue(where)
    assert_matches(job(spark, base), sql, base)


def _land(table: pa.Table, folder: str, part: int, rows: slice) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table.slice(rows.start, rows.stop - rows.start), f"{folder}/part-{part:03d}.parquet")


def test_arrival_log_restarts(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/landed_files.parquet")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "log")
    n = table.num_rows
    _land(table, landing, 0, slice(0, n // 2))
    first = jobs.run_arrival_log(spark, landing, root).count()
    assert first == n // 2
    _land(table, landing, 1, slice(n // 2, n))
    log = jobs.run_arrival_log(spark, landing, root)
    keys = [(r.relative_path, r.modification_time) for r in log.collect()]
    assert len(keys) == n == len(set(keys))
    files_before = sorted(os.listdir(f"{root}/log"))
    assert jobs.run_arrival_log(spark, landing, root).count() == n
    assert sorted(os.listdir(f"{root}/log")) == files_before


def test_latest_values_out_of_order(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/kpi_entries.parquet")
    landing, root = str(tmp_path / "loads"), str(tmp_path / "cur")
    n = table.num_rows
    # Later loads first, earlier loads second: older rows must not replace newer ones.
    _land(table, landing, 0, slice(n // 2, n))
    jobs.run_latest_values(spark, landing, root)
    _land(table, landing, 1, slice(0, n // 2))
    got = jobs.run_latest_values(spark, landing, root)
    assert_matches(got, jobs.KPI_LATEST_VALUES_STREAM_SQL, sf001)


def test_latest_values_keep_no_state(spark, sf001, tmp_path):
    # A state store has a fixed number of partitions, which grow with the table.
    table = pq.read_table(f"{sf001}/kpi_entries.parquet")
    landing, root = str(tmp_path / "loads"), str(tmp_path / "cur")
    _land(table, landing, 0, slice(0, 1000))
    jobs.run_latest_values(spark, landing, root)
    assert os.path.isdir(f"{root}/checkpoint/commits") and not os.path.exists(f"{root}/checkpoint/state")


def test_dedup_across_restarts(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/kpi_entries.parquet")
    landing, root = str(tmp_path / "loads"), str(tmp_path / "dedup")
    n = table.num_rows
    for i, part in enumerate([slice(0, n // 3), slice(n // 3, 2 * n // 3), slice(2 * n // 3, n)]):
        _land(table, landing, i, part)
        got = jobs.run_dedup(spark, landing, root)
    assert_matches(got, jobs.KPI_ENTRIES_DEDUP_STREAM_SQL, sf001)


def test_workbook_stream_once(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/landed_files.parquet")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "wb")
    n = table.num_rows
    _land(table, landing, 0, slice(0, n // 2))
    jobs.run_workbook_ingest(spark, landing, root)
    _land(table, landing, 1, slice(n // 2, n))
    cells = jobs.run_workbook_ingest(spark, landing, root)
    jobs.run_workbook_ingest(spark, landing, root)
    rows = wb.sheet_rows(cells)
    batch = wb.sheet_rows(wb.parse_workbooks(spark.read.parquet(f"{sf001}/landed_files.parquet").filter(wb.is_workbook())))
    assert normalise(rows.collect()) == normalise(batch.collect())


def test_directory_arrivals_once(spark, tmp_path):
    from ledgerkit.streaming.jobs import start_arrival_log
    from ledgerkit.streaming.sources import file_arrivals

    landing = tmp_path / "landing"
    (landing / "2025" / "01").mkdir(parents=True)
    (landing / "2025" / "01" / "a.xlsx").write_bytes(b"made-up bytes for the test")
    (landing / "b.csv").write_text("x\n1\n")
    sink, ck = str(tmp_path / "log"), str(tmp_path / "ck")
    start_arrival_log(file_arrivals(spark, str(landing)), sink, ck).awaitTermination()
    (landing / "2025" / "01" / "c.xlsm").write_bytes(b"more made-up bytes")
    start_arrival_log(file_arrivals(spark, str(landing)), sink, ck).awaitTermination()
    got = sorted(r.relative_path for r in spark.read.parquet(sink).collect())
    assert got == ["2025/01/a.xlsx", "2025/01/c.xlsm", "b.csv"]
