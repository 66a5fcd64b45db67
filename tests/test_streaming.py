"""Check that streaming jobs match the batch result regardless of arrival order, batching or restarts."""

import pyarrow.parquet as pq
import pytest

from shelfcast.operators import joins
from shelfcast.streaming import history
from tests.made_up import make_edge_case_tables
from tests.support import assert_same_rows, day, run_sql, to_sorted_tuples, write_tables
from tests.test_jobs_match_sql import JOBS, REFERENCE_QUERIES

SOURCE_TABLE_BY_JOB = {
    "stream_sales_ingest": "sales_export",
    "stream_cluster_daily_totals": "daily_sales",
    "stream_unit_activity": "daily_sales",
    "stream_unit_daily_sales": "unit_history",
    "stream_latest_features": "unit_history",
    "stream_history_upserts": "history_updates",
    "stream_forecast_errors": "forecast_log",
}


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_JOB)
def test_stream_processes_rows_exactly_once_across_restarts(spark, tmp_path, name):
    tables = make_edge_case_tables()
    source = SOURCE_TABLE_BY_JOB[name]
    rows = tables[source]
    data_dir = write_tables(tmp_path / "in", files=2, **{**tables, source: rows[::2]})
    output_dir = tmp_path / "out"
    JOBS[name](spark, data_dir, output_dir, files_per_batch=1)

    # Simulate a crash after the second micro-batch is written but before it is committed to the checkpoint.
    (commits_dir,) = output_dir.glob("*/_checkpoint/commits")
    for commit_file in (commits_dir / "1", commits_dir / ".1.crc"):
        commit_file.unlink()
    write_tables(tmp_path / "in", **{source: rows[1::2]})

    expected = run_sql(data_dir, REFERENCE_QUERIES[name])
    assert_same_rows(
        JOBS[name](spark, data_dir, output_dir, files_per_batch=1), expected
    )
    assert_same_rows(JOBS[name](spark, data_dir, output_dir), expected)
    assert not list(output_dir.glob("*/_checkpoint/state"))


def test_forecast_error_stream_initializes_actuals_lazily_and_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    init_calls = []
    original_cls = history.StoredActuals
    monkeypatch.setattr(
        history,
        "StoredActuals",
        lambda *args: init_calls.append(1) or original_cls(*args),
    )
    for _ in range(2):
        history.stream_forecast_errors(spark, awkward_dir, tmp_path, files_per_batch=1)
    assert len(init_calls) == 1 and len(list(tmp_path.glob("run_errors/*batch*"))) == 3


def test_large_batch_aggregation_bounds_partition_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 200)
    monkeypatch.setattr(joins, "TASK_ROWS", 200)
    rows = [(f"u{unit}", day(n), 1.0) for unit in range(2000) for n in range(3)]
    rows += [("hot", day(n % 5), [2.0, None, float("nan")][n % 3]) for n in range(600)]
    data_dir = write_tables(tmp_path, unit_history=rows)
    totals_df = history.stream_unit_daily_sales(spark, data_dir, tmp_path / "out")

    assert_same_rows(
        totals_df, run_sql(data_dir, REFERENCE_QUERIES["stream_unit_daily_sales"])
    )
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("out/*/*batch0*/part-*")
        )
        < 300
    )


def test_sales_batch_writes_only_affected_units(spark, tmp_path):
    for batch in (
        [(unit, day(n), 1.0) for unit in "ABC" for n in range(30)],
        [("B", day(30), 5.0)],
    ):
        latest_df = history.stream_latest_features(
            spark, write_tables(tmp_path, unit_history=batch), tmp_path / "out"
        )
    (second_batch_dir,) = tmp_path.glob("out/newest_days/*batch1*")
    assert to_sorted_tuples(spark.read.parquet(str(second_batch_dir)), "unit_id") == [
        ("B",)
    ]
    assert to_sorted_tuples(latest_df, "unit_id", "unit_sales", "unit_sales_lag1") == [
        ("A", 0, 1),
        ("B", 5, 1),
        ("C", 0, 1),
    ]
