"""Daily and weekly tables of sales per unit, most of them zero-filled panels."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.enrichment import (
    CATEGORIES,
    store_traffic,
    with_cluster,
    with_products,
    with_stores,
)
from shelfcast.operators.history import daily_history
from shelfcast.operators.holidays import with_holiday_count
from shelfcast.operators.joins import MeasuredTable
from shelfcast.operators.sales import (
    UNIT,
    daily_unit_sales,
    sales_series,
    weekly_series,
)
from shelfcast.operators.selection import stable_series
from shelfcast.operators.series import observed_dates, to_panel
from shelfcast.operators.store_calendar import store_calendar
from shelfcast.plans.inputs import read_demand, read_history_series
from shelfcast.settings import FeatureSettings, FoldSettings, StabilityThresholds
from shelfcast.sources.folders import resolve_output_folder
from shelfcast.sources.tables import read_table, write_table


def unit_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the history to one row per unit and date, without zero-filling missing dates."""
    return daily_history(read_table(spark, data_dir, "unit_history"))


def densify_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row for every combination of unit and date in the history, filling gaps with 0."""
    return to_panel(read_history_series(spark, data_dir))


def promotion_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily panel of all units, with ``onpromotion`` set to 1 on known promotion days."""
    return to_panel(
        sales_series(read_demand(spark, data_dir), promotion=True).drop(*UNIT)
    )


def weekly_unit_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly panel of all units. This grain suits items too slow-moving to forecast daily."""
    return to_panel(weekly_series(read_demand(spark, data_dir)).drop(*UNIT))


def build_enriched_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: StabilityThresholds = StabilityThresholds(),
) -> DataFrame:
    """Join product, store and holiday data to the stable units' panel and write ``enriched_panel``."""
    series = stable_series(read_demand(spark, data_dir), limits)
    series = with_products(series, read_table(spark, data_dir, "products"))
    series = with_stores(series, read_table(spark, data_dir, "stores"))
    panel = with_holiday_count(
        to_panel(series), read_table(spark, data_dir, "holiday_events")
    )
    enriched = panel.select(
        "unit_id", "date", *UNIT, "unit_sales", "is_holiday", *CATEGORIES, "cluster"
    )
    return write_table(
        enriched, resolve_output_folder(spark, output_dir), "enriched_panel"
    )


def slice_panel(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    before: dt.date | None = FoldSettings.test_start,
    cluster: int | None = None,
    limits: StabilityThresholds = StabilityThresholds(),
) -> DataFrame:
    """Filter the stable units' panel by date range and, optionally, by cluster.

    The default range ends before the test period. Filters are applied after unit selection and
    zero-filling, both of which depend on the full history.
    """
    series = stable_series(read_demand(spark, data_dir), limits)
    panel = to_panel(
        with_cluster(series, read_table(spark, data_dir, "stores")).drop(*UNIT)
    )
    if start:
        panel = panel.where(F.col("date") >= start)
    if before:
        panel = panel.where(F.col("date") < before)
    return panel if cluster is None else panel.where(F.col("cluster") == cluster)


def sales_with_store_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each unit's daily sales to its store's transaction count and the change in that count."""
    traffic = store_traffic(read_table(spark, data_dir, "store_transactions"))
    return MeasuredTable(traffic, ["store_nbr", "date"]).join(
        daily_unit_sales(read_demand(spark, data_dir))
    )


def build_store_calendar(
    spark: SparkSession,
    data_dir: str,
    country: str = "Orvandel",
    days_ahead: int = FeatureSettings.horizon,
) -> DataFrame:
    """Build each store's calendar of days off, events, workdays and paydays through the forecast horizon."""
    dates = observed_dates(read_table(spark, data_dir, "daily_sales"))
    horizon_dates = dates.agg(
        F.explode(F.sequence(F.max("date"), F.max("date") + days_ahead))
    )
    stores, events = (
        read_table(spark, data_dir, name) for name in ("stores", "holiday_events")
    )
    return store_calendar(stores, dates.union(horizon_dates), events, country)
