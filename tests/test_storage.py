from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfcast.operators.updates import sum_by_keys
from shelfcast.sources.folders import (
    CHECKPOINT_DIR_KEY,
    resolve_output_folder,
    scratch_folder,
    get_shared_root,
)
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.tables import temporary_table
from tests.support import copy_folder_excluding, to_sorted_tuples

SCHEMA = "key STRING, n BIGINT"
JOB_FAILURE_ERRORS = (Py4JJavaError, PySparkException)


def make_keyed_df(spark, **values):
    return spark.createDataFrame(list(values.items()), SCHEMA).coalesce(1)


def with_failing_column(df):
    return df.withColumn("n", F.raise_error("stopped on purpose").cast("long"))


def test_merge_upserts_rows_by_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert not table.exists() and to_sorted_tuples(table.read()) == []

    table.replace(make_keyed_df(spark, a=1, b=1, c=1))
    table.merge(make_keyed_df(spark, b=9, d=9))
    table.merge(make_keyed_df(spark, b=3))
    assert to_sorted_tuples(table.read()) == [("a", 1), ("b", 3), ("c", 1), ("d", 9)]


def test_batch_replay_is_idempotent_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], sum_by_keys(["key"]), compact_after=2
    )
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.merge(make_keyed_df(spark, a=1, **{f"only {batch_id}": 5}), batch_id)

    assert to_sorted_tuples(table.read()) == [
        ("a", 4),
        *((f"only {n}", 5) for n in range(4)),
    ]
    active_parts = {
        Path(urlparse(file).path).parent for file in table.read().inputFiles()
    }
    assert len(active_parts) == 2
    assert set(map(Path, table.superseded())) == set(tmp_path.iterdir()) - active_parts


def test_last_batch_id_is_preserved_after_vacuum(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path / "all"),
        SCHEMA,
        ["key"],
        sum_by_keys(["key"]),
        compact_after=2,
    )
    for batch_id in range(3):
        table.merge(make_keyed_df(spark, a=1), batch_id)
    assert table.changes_since(0).count() == 2

    vacuumed = replace(
        table,
        path=copy_folder_excluding(
            tmp_path / "all", tmp_path / "tidy", table.superseded()
        ),
    )
    vacuumed.merge(make_keyed_df(spark, a=1), 2)
    assert (
        len(table.superseded()) == 3
        and vacuumed.last_batch() == 2
        and to_sorted_tuples(vacuumed.read()) == [("a", 3)]
    )
    assert vacuumed.changes_since(0) is vacuumed.changes_since(None) is None


def test_uncommitted_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], sum_by_keys(["key"]))
    table.merge(make_keyed_df(spark, a=1), 0)
    with pytest.raises(JOB_FAILURE_ERRORS):
        table.merge(with_failing_column(make_keyed_df(spark, a=10)), 1)
    table.merge(make_keyed_df(spark, a=10), 1)
    # Simulate a crash after the data files are written but before the _SUCCESS marker is created.
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert to_sorted_tuples(table.read()) == [("a", 1)]

    table.merge(make_keyed_df(spark, a=10), 1)
    assert to_sorted_tuples(table.read()) == [("a", 11)]


def test_output_and_checkpoint_dirs_use_session_config():
    checkpoint_dirs = []
    mock_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    mock_session = SimpleNamespace(
        conf={CHECKPOINT_DIR_KEY: "hdfs:///shared"}, sparkContext=mock_context
    )
    assert resolve_output_folder(mock_session).startswith("hdfs:///shared/shelfcast-")
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_scratch_folder_is_removed_after_failure(spark):
    with pytest.raises(KeyError), scratch_folder(spark) as scratch_uri:
        scratch_dir = Path(urlparse(scratch_uri).path)
        (scratch_dir / "part").write_text("temporary")
        raise KeyError
    assert (
        scratch_uri.startswith(get_shared_root(spark))
        and scratch_dir.parent.exists()
        and not scratch_dir.exists()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=mock_context))


def test_temporary_table_removes_its_files_on_exit(spark):
    get_shared_root(spark)
    root_dir = Path(urlparse(get_shared_root(spark)).path)
    initial_paths = set(root_dir.iterdir())
    with temporary_table(spark.range(5)) as temp_df:
        assert temp_df.count() == 5 and set(root_dir.iterdir()) - initial_paths
    assert not set(root_dir.iterdir()) - initial_paths
