"""Check the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from shelfcast.jobs import discover_jobs
from shelfcast.operators import joins
from shelfcast.operators.joins import HOT_KEY_ROWS, MeasuredTable, lookup_join
from shelfcast.operators.sales import daily_unit_sales
from tests.support import (
    assert_same_rows,
    get_final_plan,
    session_options,
    to_sorted_tuples,
)

JOBS = discover_jobs()
MAX_COMPILED_METHOD_BYTES = 8000


def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(spark):
    key = (
        F.when(F.col("id") % 3 == 0, 0)
        .when(F.col("id") > 1, F.col("id") % 1000)
        .alias("key")
    )
    fact_df = spark.range(0, 300_000, numPartitions=16).select(
        key, F.xxhash64("id").alias("payload")
    )
    lookup_df = spark.range(5000).groupBy(key).agg(F.max("id").alias("found"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_options(spark, skew_join_conf):
        result = (
            lookup_join(fact_df, lookup_df, ["key"])
            .groupBy("key")
            .agg(F.count("found"), F.max("payload"))
        )
        assert "skew=true" in get_final_plan(result)
        assert sum(match_count for _, match_count, _ in result.collect()) == 300_000


@pytest.mark.parametrize(
    ("length", "join"), [(10, "BroadcastHashJoin"), (100_000, "SortMergeJoin")]
)
def test_computed_table_is_broadcast_only_below_size_limit(spark, length, join):
    lookup_df = spark.range(100).withColumn(
        "values", F.array_repeat(F.col("id"), length)
    )
    result = (
        MeasuredTable(lookup_df, ["id"])
        .join(spark.range(1000), "inner")
        .select(F.get("values", "id"))
    )
    assert join in get_final_plan(result)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_table_join_spreads_hot_keys_across_partitions(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    rows_per_hot_key = HOT_KEY_ROWS + 1
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 1000)
    fact_df = spark.range(0, 3 * rows_per_hot_key, numPartitions=16).select(
        key.alias("key")
    )
    lookup_df = spark.range(500).select(F.col("id").alias("key"))
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_options(spark, no_broadcast_or_aqe):
        joined_df = MeasuredTable(lookup_df, ["key"]).join(fact_df, how)
        assert max(
            to_sorted_tuples(joined_df.groupBy(F.spark_partition_id()).count(), "count")
        ) < (rows_per_hot_key / 4,)
        expected_df = lookup_join(fact_df, lookup_df, ["key"], how)
        assert to_sorted_tuples(joined_df.groupBy("key").count()) == to_sorted_tuples(
            expected_df.groupBy("key").count()
        )


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_large_table_join_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "TASK_ROWS", 1000)
    keys = [
        F.nullif(F.col("id") % modulus, F.lit(1)).alias(name)
        for name, modulus in (("a", 71), ("b", 73))
    ]
    fact_df = spark.range(30_000).select("id", *keys)
    lookup_df = spark.range(4000).select(*keys, F.hash("id"))
    joined_df = MeasuredTable(lookup_df, ["a", "b"]).join(fact_df)
    assert max_partition_rows(joined_df) < 1500
    assert_same_rows(joined_df, lookup_join(fact_df, lookup_df, ["a", "b"]))


def test_daily_aggregation_bounds_partition_size_with_hot_key(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    monkeypatch.setattr(joins, "TASK_ROWS", 1000)
    sales_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, NULL, id % 2003) AS item_nbr",
        "1L AS store_nbr",
        "date_from_unix_date(int(id % 13)) AS date",
        "double(id % 5) AS unit_sales",
        "id % 11 = 0 AS onpromotion",
    )
    daily_df = daily_unit_sales(sales_df, promotion=True)
    agg_exprs = F.expr("sum(unit_sales) AS unit_sales"), F.expr(
        "max(int(onpromotion)) AS onpromotion"
    )
    assert max_partition_rows(daily_df) < 1500
    assert_same_rows(
        daily_df, sales_df.groupBy("item_nbr", "store_nbr", "date").agg(*agg_exprs)
    )


@pytest.mark.parametrize(
    "name", ["densify_panel", "promotion_panel", "build_feature_matrix"]
)
def test_dense_rows_are_never_shuffled_or_sorted(spark, small_dir, name):
    plan = get_final_plan(JOBS[name](spark, small_dir))
    after_explode, before_explode = plan.split("Generate ", 1)
    assert (
        "Exchange" not in after_explode and "Sort " not in plan and "Window" not in plan
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((?:unit_id|item_nbr)", before_explode
            )
        )
        == 2
    )


def test_categories_are_encoded_before_series_are_exploded(spark, small_dir):
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        after_explode, before_explode = get_final_plan(
            JOBS["category_target_encoding"](spark, small_dir)
        ).split("Generate ")
    assert (
        "Exchange" not in after_explode
        and "Join" not in after_explode
        and before_explode.count("SortMergeJoin") == 5
    )


@pytest.mark.parametrize(
    "name",
    [
        "build_feature_matrix",
        "build_enriched_features",
        "training_rows",
        "baseline_error_by_horizon",
    ],
)
def test_wide_projection_codegen_stays_within_jit_method_size_limit(
    spark, small_dir, name
):
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        stages = (
            JOBS[name](spark, small_dir)._jdf.queryExecution().debug().codegenToSeq()
        )
    method_sizes = [
        stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())
    ]
    assert 0 < min(method_sizes) and max(method_sizes) <= MAX_COMPILED_METHOD_BYTES


def test_sales_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "500"}):
        plan = get_final_plan(JOBS["monthly_totals"](spark, small_dir))
    assert "GreaterThanOrEqual(unit_sales,0.0)" in plan
    assert "ReadSchema: struct<date:date,unit_sales:double>" in plan


@pytest.mark.parametrize(
    ("name", "node"),
    [
        ("sales_preview", "TakeOrderedAndProject"),
        ("worst_forecast_units", "10, Partial"),
    ],
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, name, node):
    assert node in get_final_plan(JOBS[name](spark, small_dir))
