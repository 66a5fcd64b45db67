"""Check that incrementally updated tables match a full rebuild."""

import datetime as dt
from functools import partial

import pytest

from shelfcast.plans import maintenance, maintenance_sql
from shelfcast.plans.maintenance import (
    merge_history_updates,
    refresh_features_after_updates,
    upsert_latest_forecasts,
)
from shelfcast.sources.keyed_table import KeyedTable
from tests.made_up import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    copy_folder_excluding,
    day,
    run_sql,
    to_sorted_tuples,
    write_tables,
)

NOON = dt.datetime(2026, 1, 1, 12, tzinfo=dt.UTC)
HISTORY = [
    (unit, day(n), float(n % 5)) for unit in "ABC" for n in range(400) if n != 20
]


def read_latest_part(spark, table_dir):
    return spark.read.parquet(str(max(table_dir.iterdir())))


def test_merge_ignores_late_arriving_stale_updates(spark, tmp_path):
    tables = make_edge_case_tables()
    newest_first = sorted(
        tables["history_updates"], key=lambda update: update[1::-1], reverse=True
    )
    data_dir = write_tables(tmp_path / "all", **tables)

    for i, batch in enumerate([newest_first[:5], newest_first[5:], newest_first[5:]]):
        batch_dir = tmp_path / str(i)
        write_tables(
            batch_dir, unit_history=tables["unit_history"], history_updates=batch
        )
        merged_df = merge_history_updates(spark, str(batch_dir), tmp_path / "out")
    assert_same_rows(
        merged_df, run_sql(data_dir, maintenance_sql.MERGE_HISTORY_UPDATES)
    )


def test_upsert_does_not_overwrite_newer_forecasts(spark, tmp_path):
    newest_first = sorted(
        make_edge_case_tables()["forecast_log"], key=lambda row: row[3], reverse=True
    )
    data_dir = write_tables(tmp_path / "all", forecast_log=newest_first)

    for i, batch in enumerate(
        [newest_first[:500], newest_first[400:], newest_first[600:]]
    ):
        batch_dir = write_tables(tmp_path / str(i), forecast_log=batch)
        latest_df = upsert_latest_forecasts(spark, batch_dir, tmp_path / "out")
    assert_same_rows(
        latest_df, run_sql(data_dir, maintenance_sql.UPSERT_LATEST_FORECASTS)
    )


@pytest.mark.parametrize(
    ("update", "written"),
    [
        (("B", day(30), 99.0), [("B", day(n)) for n in (23, *range(30, 51), 395)]),
        (("B", day(400), 99.0), [(unit, day(n)) for unit in "ABC" for n in (393, 400)]),
    ],
    ids=["correction", "new day"],
)
def test_refresh_writes_only_changed_rows(spark, tmp_path, update, written):
    data_dir = write_tables(
        tmp_path / "in", unit_history=HISTORY, history_updates=[(1, NOON, *update)]
    )
    refreshed_df = refresh_features_after_updates(spark, data_dir, tmp_path / "out")

    assert_same_rows(
        refreshed_df, run_sql(data_dir, maintenance_sql.REFRESH_FEATURES_AFTER_UPDATES)
    )
    assert (
        to_sorted_tuples(
            read_latest_part(spark, tmp_path / "out" / "features"), "unit_id", "date"
        )
        == written
    )


def test_refresh_handles_inserted_and_deleted_units_and_dates(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", unit_history=HISTORY)
    last_day_deletes = [
        (4 + n, NOON, unit, day(399), None) for n, unit in enumerate("ABC")
    ]
    batches = [
        [(1, NOON, "D", day(20), 1.0), (2, NOON, "A", day(-3), 2.0)],
        [(3, NOON, "D", day(20), None), *last_day_deletes],
        [(7, NOON, "D", day(5), 4.0)],
        [],
    ]
    for batch in batches:
        write_tables(tmp_path / "in", history_updates=batch)
        refreshed_df = refresh_features_after_updates(spark, data_dir, tmp_path / "out")
        assert_same_rows(
            refreshed_df,
            run_sql(data_dir, maintenance_sql.REFRESH_FEATURES_AFTER_UPDATES),
        )


def test_refresh_includes_updates_merged_since_last_refresh(spark, tmp_path):
    updates = [(n, NOON, unit, day(100 * n), 50.0) for n, unit in enumerate("ABC")]
    jobs = [
        refresh_features_after_updates,
        merge_history_updates,
        refresh_features_after_updates,
    ]
    for job, update in zip(jobs, updates):
        batch_dir = write_tables(
            tmp_path / update[2], unit_history=HISTORY, history_updates=[update]
        )
        result = job(spark, batch_dir, tmp_path / "out")

    data_dir = write_tables(
        tmp_path / "all", unit_history=HISTORY, history_updates=updates
    )
    assert_same_rows(
        result, run_sql(data_dir, maintenance_sql.REFRESH_FEATURES_AFTER_UPDATES)
    )


@pytest.mark.parametrize(
    "job",
    [merge_history_updates, upsert_latest_forecasts, refresh_features_after_updates],
)
def test_rerun_writes_no_new_files(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, tmp_path)
    files = set(tmp_path.rglob("*"))
    job(spark, awkward_dir, tmp_path)
    assert set(tmp_path.rglob("*")) == files


def test_single_correction_reads_only_required_month_partitions(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", unit_history=HISTORY, history_updates=[])
    refresh_features_after_updates(spark, data_dir, tmp_path / "out")
    write_tables(
        tmp_path / "in", history_updates=[(1, NOON, "B", dt.date(2024, 6, 15), 99.0)]
    )

    # Temporarily corrupt the partitions that should be pruned, so the refresh fails if it reads them.
    required_files = set(tmp_path.glob("out/history/*/month=20240[567]/*.parquet"))
    pruned_files = {
        file: file.read_bytes()
        for file in tmp_path.glob("out/*/*/month=*/*.parquet")
        if file not in required_files
    }
    for file, content in pruned_files.items():
        file.write_bytes(bytes(len(content)))
    refreshed_df = refresh_features_after_updates(spark, data_dir, tmp_path / "out")
    for file, content in pruned_files.items():
        file.write_bytes(content)
    assert len(pruned_files) > 20
    assert_same_rows(
        refreshed_df, run_sql(data_dir, maintenance_sql.REFRESH_FEATURES_AFTER_UPDATES)
    )


def test_refresh_is_correct_after_compaction_and_vacuum(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(maintenance, "KeyedTable", partial(KeyedTable, compact_after=1))
    data_dir, output_dir = (
        write_tables(tmp_path / "in", unit_history=HISTORY[::9]),
        tmp_path / "out",
    )
    jobs = [refresh_features_after_updates] * 2 + [
        merge_history_updates,
        refresh_features_after_updates,
    ]
    for i, job in enumerate(jobs):
        write_tables(
            tmp_path / "in", history_updates=[(i, NOON, "ABCD"[i], day(70 * i), 8.0)]
        )
        result = job(spark, data_dir, output_dir)
        superseded_parts = [
            part
            for table in output_dir.iterdir()
            for part in KeyedTable(spark, str(table), "", []).superseded()
        ]
        output_dir = tmp_path / copy_folder_excluding(
            output_dir, tmp_path / f"tidy{i}", superseded_parts
        )
    assert_same_rows(
        result, run_sql(data_dir, maintenance_sql.REFRESH_FEATURES_AFTER_UPDATES)
    )
