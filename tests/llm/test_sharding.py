from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.jobs import shard_documents
from shelfcast.llm.sharding import ShardTable, assign_shards
from tests.llm.corpus import (
    PYTHON_NODES,
    count_combinations,
    documents,
    make_edge_case_rows,
)
from tests.support import get_final_plan, to_sorted_tuples


def test_slots_are_balanced_and_shard_removal_reassigns_few_other_slots():
    before = ShardTable().owners()
    after = ShardTable([n for n in range(64) if n != 17]).owners()
    assert set(Counter(before).values()) == {1024, 1025} and set(
        Counter(after).values()
    ) == {1040, 1041}
    assert sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * len(
        before
    )
    assert ShardTable([2, 0, 1], 7).owners() == ShardTable([0, 1, 2], 7).owners()


@pytest.mark.parametrize(
    ("shards", "slots"),
    [([], 7), ([1, 1], 7), (range(8), 7), ([1], 9), ([1], 2**31 - 1)],
)
def test_rejects_invalid_shard_table(shards, slots):
    with pytest.raises(ValueError):
        ShardTable(shards, slots)


def test_shard_assignment_is_balanced_and_uses_only_broadcast_join(spark):
    docs = spark.range(64_000).select(
        (F.col("id") * 65537).alias("doc_id"), F.lit("one hot text").alias("text")
    )
    sharded_df = assign_shards(docs)
    assert all(
        850 < count < 1150 for count in count_combinations(sharded_df, "shard").values()
    )
    plan = get_final_plan(sharded_df)
    assert "BroadcastHashJoin" in plan and not [
        node for node in ("hashpartitioning", *PYTHON_NODES) if node in plan
    ]


def test_edge_case_rows_match_shard_table_and_preserve_columns(spark):
    table = ShardTable([4, 8, 15], 101)
    docs = documents(spark, make_edge_case_rows())
    sharded_df = assign_shards(docs, table)
    shard_by_slot = table.owners()
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    assert count_combinations(sharded_df, "doc_id", "text") == Counter(
        make_edge_case_rows()
    )
    assert all(
        shard_by_slot[slot] == shard
        for slot, shard in to_sorted_tuples(sharded_df, "slot", "shard")
    )
    assert (
        len(count_combinations(sharded_df.where("doc_id = 5"), "slot"))
        == 1
        < len(count_combinations(sharded_df.where("doc_id IS NULL"), "slot"))
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd rows", "empty"])
def test_writes_documents_partitioned_by_shard(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    manifest_df = shard_documents(
        spark, str(tmp_path), str(tmp_path), ShardTable(range(3), 101)
    )
    assert count_combinations(manifest_df, "doc_id", "n_bytes") == Counter(
        (doc_id, len((text or "").encode())) for doc_id, text in rows
    )
    for (shard,) in count_combinations(manifest_df, "shard"):
        shard_df = spark.read.parquet(
            str(tmp_path / "shards.parquet" / f"shard={shard}")
        )
        assert count_combinations(shard_df, "doc_id") == count_combinations(
            manifest_df.where(F.col("shard") == shard), "doc_id"
        )
