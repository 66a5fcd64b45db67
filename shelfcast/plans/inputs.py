"""Shared readers for the input views used by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.enrichment import with_products, with_stores
from shelfcast.operators.history import history_series
from shelfcast.operators.sales import drop_returns
from shelfcast.operators.selection import stable_series
from shelfcast.settings import StabilityThresholds
from shelfcast.sources.folders import checkpoint
from shelfcast.sources.tables import read_table


def read_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales, excluding returns and missing quantities. Rows are not deduplicated."""
    return drop_returns(read_table(spark, data_dir, "daily_sales"))


def read_history_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``unit_history`` as one zero-filled series per unit."""
    return history_series(read_table(spark, data_dir, "unit_history"))


def read_modelled_series(
    spark: SparkSession, data_dir: str, limits: StabilityThresholds
) -> DataFrame:
    """Read the stable units' series with promotion, product and store data, checkpointed for reuse."""
    series = stable_series(read_demand(spark, data_dir), limits, promotion=True)
    series = with_products(series, read_table(spark, data_dir, "products"))
    return checkpoint(with_stores(series, read_table(spark, data_dir, "stores")))
