"""Streaming jobs over sales CSV exports and raw daily sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.values import to_indicator, unit_key
from shelfcast.operators.enrichment import with_cluster
from shelfcast.operators.sales import UNIT, drop_returns
from shelfcast.operators.selection import (
    activity_from_bitmaps,
    bitmap_dates,
    merged_blocks,
    build_sale_bitmaps,
    stability_conditions,
)
from shelfcast.operators.updates import sum_by_keys
from shelfcast.settings import StabilityThresholds
from shelfcast.sources.folders import join_path, resolve_output_folder
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.sales_lines import summarize_files, parse_lines
from shelfcast.sources.tables import read_table, table_path
from shelfcast.streaming.runner import run_available_now, run_foreach_batch, read_stream


def stream_sales_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append incoming CSV lines to ``streamed_sales_lines`` and return a per-file summary of all lines.

    As in the batch ingest, typed sales go to the ``status=valid`` partition and invalid lines to
    ``status=rejected``. A single file sink writes both, so they are committed atomically, exactly once.
    """
    path = table_path(resolve_output_folder(spark, output_dir), "streamed_sales_lines")
    parsed_df = parse_lines(
        read_stream(spark, data_dir, "sales_export", files_per_batch)
    )
    run_available_now(
        parsed_df.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", path),
        path,
    )
    return summarize_files(spark.read.schema(parsed_df.schema).parquet(path))


def stream_cluster_daily_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain running totals of sales and promoted sales per store cluster and day.

    Each batch is pre-aggregated by store and day before the join to ``stores``, which avoids skew.
    """
    keys = ["cluster", "date"]
    table = KeyedTable(
        spark,
        join_path(resolve_output_folder(spark, output_dir), "cluster_daily_totals"),
        "cluster INT, date DATE, n_rows BIGINT, total_sales DOUBLE, promo_sales DOUBLE",
        keys,
        sum_by_keys(keys),
    )
    stores_df = read_table(spark, data_dir, "stores")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        store_totals_df = batch_df.groupBy("store_nbr", "date").agg(
            F.count("*").alias("n_rows"),
            F.sum("unit_sales").alias("total_sales"),
            F.sum(F.col("unit_sales") * to_indicator("onpromotion")).alias(
                "promo_sales"
            ),
        )
        table.merge(
            with_cluster(store_totals_df, stores_df).drop("store_nbr"), batch_id
        )

    sales_df = drop_returns(
        read_stream(spark, data_dir, "daily_sales", files_per_batch)
    )
    run_foreach_batch(sales_df.drop("id", "item_nbr"), table.path, merge_batch)
    return table.read()


def stream_unit_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    limits: StabilityThresholds = StabilityThresholds(),
) -> DataFrame:
    """Track each unit's sale dates and whether it is currently stable enough for modelling.

    The table stores bitmaps with one bit per unit and day, and the stream itself is stateless.
    Stability is evaluated on read, because a new date can change the result for units with no new rows.
    """
    sales_df = drop_returns(
        read_stream(spark, data_dir, "daily_sales", files_per_batch)
    )
    path = join_path(resolve_output_folder(spark, output_dir), "unit_activity")
    table = KeyedTable(
        spark,
        path,
        build_sale_bitmaps(sales_df).schema,
        [*UNIT, "block"],
        merged_blocks,
    )
    run_foreach_batch(
        sales_df,
        path,
        lambda df, batch_id: table.merge(build_sale_bitmaps(df), batch_id),
    )

    bitmaps_df = table.read()
    return activity_from_bitmaps(bitmaps_df, bitmap_dates(bitmaps_df)).select(
        unit_key().alias("unit_id"),
        *("sale_dates", "first_date", "last_date"),
        stability_conditions(limits)["stable"].alias("is_stable"),
    )
