"""Streaming jobs over unit history, history updates and forecasts."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.errors import absolute_error
from shelfcast.functions.values import finite_sum, zero_if_negligible
from shelfcast.operators.days import aggregate_daily
from shelfcast.operators.features import (
    featurize,
    lags,
    rolling_means,
    rolling_nonzero_shares,
)
from shelfcast.operators.history import drop_null_keys, newest_days, recent_series
from shelfcast.operators.scoring import StoredActuals
from shelfcast.operators.updates import DAY_KEY, latest_updates, sum_by_keys
from shelfcast.settings import FeatureSettings
from shelfcast.sources.folders import join_path, resolve_output_folder, scratch_folder
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.tables import SCHEMAS, read_table
from shelfcast.streaming.runner import run_foreach_batch, read_stream


def stream_unit_daily_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate net sales and row counts per unit and day. Each batch writes only its own subtotals."""
    table = KeyedTable(
        spark,
        join_path(resolve_output_folder(spark, output_dir), "unit_daily_sales"),
        "unit_id STRING, date DATE, unit_sales DOUBLE, n_rows BIGINT",
        DAY_KEY,
        sum_by_keys(DAY_KEY),
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = batch_df.withColumn("n_rows", F.lit(1).cast("long"))
        table.merge(
            aggregate_daily(
                df, ["unit_id"], {"unit_sales": finite_sum, "n_rows": F.sum}
            ),
            batch_id,
        )

    history_df = drop_null_keys(
        read_stream(spark, data_dir, "unit_history", files_per_batch)
    )
    run_foreach_batch(history_df, table.path, merge_batch)
    return table.read().withColumn(
        "unit_sales", zero_if_negligible(F.col("unit_sales"))
    )


def stream_latest_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute lag and rolling features at the latest date for every unit, including inactive ones.

    The latest date never moves backward, so a day outside a unit's longest window is never needed
    again. The table therefore retains only that many days per unit, however long the stream has run.
    Each batch writes only its own units without reading the table; missing days are zero-filled on read.
    """
    windows = FeatureSettings.windows
    features = (
        lags([1, 7, 14])
        + rolling_means(windows)
        + rolling_nonzero_shares([max(windows)])
    )
    retained_days = features.rows_back + 1

    def explode_days(units_df: DataFrame) -> DataFrame:
        return units_df.select("unit_id", F.inline("days"))

    table = KeyedTable(
        spark,
        join_path(resolve_output_folder(spark, output_dir), "newest_days"),
        "unit_id STRING, days ARRAY<STRUCT<date: DATE, unit_sales: DOUBLE>>",
        ["unit_id"],
        lambda units_df: newest_days(explode_days(units_df), retained_days),
    )
    history_df = read_stream(spark, data_dir, "unit_history", files_per_batch)
    days = F.array(F.struct("date", "unit_sales")).alias("days")
    run_foreach_batch(history_df.select("unit_id", days), table.path, table.merge)
    return featurize(
        recent_series(explode_days(table.read()), retained_days), features, last=1
    )


def stream_history_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest update for each unit and day, and flag deletions as ``withdrawn``."""
    path = join_path(resolve_output_folder(spark, output_dir), "valid_updates")
    table = KeyedTable(spark, path, SCHEMAS["history_updates"], DAY_KEY, latest_updates)
    run_foreach_batch(
        read_stream(spark, data_dir, "history_updates", files_per_batch),
        path,
        table.merge,
    )
    withdrawn = F.col("unit_sales").isNull().alias("withdrawn")
    return table.read().select(*DAY_KEY, "update_id", "unit_sales", withdrawn)


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute WAPE and MAE per model run, scoring forecasts against the current history as they arrive.

    Actuals are materialized on the first batch, and each batch reads only the months it needs.
    """
    keys = ["model", "run_date"]
    table = KeyedTable(
        spark,
        join_path(resolve_output_folder(spark, output_dir), "run_errors"),
        "model STRING, run_date DATE, n BIGINT, error_total DOUBLE, actual_total DOUBLE",
        keys,
        sum_by_keys(keys),
    )

    @cache
    def get_actuals() -> StoredActuals:
        return StoredActuals(read_table(spark, data_dir, "unit_history"), work_dir)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        errors_df = (
            get_actuals()
            .pairs(batch_df)
            .select(
                *keys,
                F.lit(1).alias("n"),
                absolute_error().alias("error_total"),
                F.col("actual").alias("actual_total"),
            )
        )
        table.merge(errors_df, batch_id)

    with scratch_folder(spark) as work_dir:
        run_foreach_batch(
            read_stream(spark, data_dir, "forecast_log", files_per_batch),
            table.path,
            merge_batch,
        )
    return table.read().select(
        *keys,
        "n",
        F.try_divide("error_total", "actual_total").alias("wape"),
        (F.col("error_total") / F.col("n")).alias("mae"),
    )
