"""Exploratory analysis of demand drivers: holidays, products, stores, promotions, oil, traffic and seasons."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.values import to_indicator, is_finite
from shelfcast.models.shapes import group_shapes, weekday_shares
from shelfcast.operators.distribution import describe_by_group
from shelfcast.operators.enrichment import (
    CATEGORIES,
    filter_stores_with_sales,
    store_traffic,
    with_products,
    with_stores,
)
from shelfcast.operators.histograms import BINS, histogram
from shelfcast.operators.holidays import counts_by_locale, with_holiday_count
from shelfcast.operators.joins import join_by_date
from shelfcast.operators.profiling import aggregate_to_rows
from shelfcast.operators.ranking import with_position
from shelfcast.operators.sales import daily_unit_sales
from shelfcast.operators.selection import (
    activity,
    stable_sales,
    stable_series,
    stable_units,
)
from shelfcast.operators.series import to_panel
from shelfcast.plans.inputs import read_demand
from shelfcast.settings import StabilityThresholds
from shelfcast.sources.folders import checkpoint
from shelfcast.sources.tables import read_table


def holiday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observed (not transferred) holidays per locale and date."""
    counts = counts_by_locale(read_table(spark, data_dir, "holiday_events"))
    return counts.select(
        "locale_name", "date", F.year("date").alias("year"), "is_holiday"
    )


def sales_by_holiday_count(
    spark: SparkSession,
    data_dir: str,
    limits: StabilityThresholds = StabilityThresholds(),
) -> DataFrame:
    """Summarize the distribution of stable units' daily sales by the number of holidays on the date."""
    return describe_by_group(
        _build_holiday_panel(spark, data_dir, limits), ["is_holiday"], "unit_sales"
    )


def holiday_unit_means(
    spark: SparkSession,
    data_dir: str,
    limits: StabilityThresholds = StabilityThresholds(),
) -> DataFrame:
    """Compute each stable unit's mean sales on days with zero, one or two holidays."""
    return (
        _build_holiday_panel(spark, data_dir, limits)
        .where(F.col("is_holiday") <= 2)
        .groupBy("unit_id", "is_holiday")
        .agg(F.count("*").alias("n_days"), F.avg("unit_sales").alias("mean_sales"))
    )


def holiday_mean_histograms(
    spark: SparkSession,
    data_dir: str,
    bins: int = BINS,
    limits: StabilityThresholds = StabilityThresholds(),
) -> DataFrame:
    """Build histograms of per-unit mean sales for days with zero, one or two holidays."""
    means = checkpoint(holiday_unit_means(spark, data_dir, limits))
    return histogram(means, "is_holiday", "mean_sales", bins).withColumnRenamed(
        "n", "n_units"
    )


def product_groups_by_median(
    spark: SparkSession,
    data_dir: str,
    limits: StabilityThresholds = StabilityThresholds(),
) -> DataFrame:
    """Summarize stable units' daily sales by product family and by class, ranked by median."""
    series = stable_series(read_demand(spark, data_dir), limits)
    products = read_table(spark, data_dir, "products")
    return _rank_groups_by_median(with_products(series, products), ["family", "class"])


def store_groups_by_median(
    spark: SparkSession,
    data_dir: str,
    limits: StabilityThresholds = StabilityThresholds(),
) -> DataFrame:
    """Summarize stable units' daily sales by state and by store cluster, ranked by median."""
    series = stable_series(read_demand(spark, data_dir), limits)
    stores = read_table(spark, data_dir, "stores")
    return _rank_groups_by_median(with_stores(series, stores), ["state", "cluster"])


def category_cardinalities(
    spark: SparkSession,
    data_dir: str,
    limits: StabilityThresholds = StabilityThresholds(),
) -> DataFrame:
    """Count the distinct values and nulls of each categorical column across the modelled units.

    Cardinality determines whether boosted trees can split on a category directly or need it encoded.
    """
    units = stable_units(activity(read_demand(spark, data_dir)), limits)
    units = with_products(units, read_table(spark, data_dir, "products"))
    agg_exprs = [
        {
            "category": F.lit(name),
            "n_values": F.count_distinct(name),
            "units_without_value": F.count_if(F.col(name).isNull()),
        }
        for name in CATEGORIES
    ]
    return aggregate_to_rows(
        with_stores(units, read_table(spark, data_dir, "stores")), agg_exprs
    )


def sales_by_promotion(
    spark: SparkSession,
    data_dir: str,
    limits: StabilityThresholds = StabilityThresholds(),
) -> DataFrame:
    """Summarize the distribution of stable units' sales records by promotion status."""
    sales = stable_sales(read_demand(spark, data_dir), limits)
    return describe_by_group(
        sales.withColumn("onpromotion", to_indicator("onpromotion")),
        ["onpromotion"],
        "unit_sales",
    )


def promotion_lift_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's lift: the ratio of promoted to non-promoted mean sales per store and day."""
    promo_sales = F.when(F.col("onpromotion") == 1, F.col("unit_sales"))
    non_promo_sales = F.when(F.col("onpromotion") == 0, F.col("unit_sales"))
    metrics = {
        "promo_days": F.count(promo_sales),
        "plain_days": F.count(non_promo_sales),
        "promo_mean": F.avg(promo_sales),
        "plain_mean": F.avg(non_promo_sales),
        "lift": F.try_divide(F.avg(promo_sales), F.avg(non_promo_sales)),
    }
    item_metrics_df = (
        daily_unit_sales(read_demand(spark, data_dir), promotion=True)
        .groupBy("item_nbr")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    products = read_table(spark, data_dir, "products")
    return with_products(item_metrics_df, products).select(
        "item_nbr", "family", *metrics
    )


def oil_sales_correlation(
    spark: SparkSession,
    data_dir: str,
    limits: StabilityThresholds = StabilityThresholds(),
) -> DataFrame:
    """Compute the Pearson correlation between the oil price and the modelled units' same-day total sales.

    The correlation is null if either variable is constant.
    """
    series = stable_series(read_demand(spark, data_dir), limits)
    panel = to_panel(with_stores(series, read_table(spark, data_dir, "stores")))
    totals = panel.groupBy("date").agg(F.sum("unit_sales").alias("total"))
    oil_prices = read_table(spark, data_dir, "oil_prices").withColumnRenamed(
        "dcoilwtico", "price"
    )
    has_variance = (F.min("total") < F.max("total")) & (F.min("price") < F.max("price"))
    pearson = F.try_divide(
        F.covar_samp("total", "price"), F.stddev_samp("total") * F.stddev_samp("price")
    )
    return join_by_date(totals, oil_prices.where(is_finite("price")), "inner").agg(
        F.count("*").alias("n_dates"),
        F.when(has_variance, pearson).alias("correlation"),
    )


def transactions_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of daily transactions to the previous recorded day's, for each store with sales."""
    traffic = store_traffic(read_table(spark, data_dir, "store_transactions"))
    filtered_traffic = filter_stores_with_sales(
        traffic, read_table(spark, data_dir, "daily_sales")
    )
    return filtered_traffic.select("store_nbr", "date", "transactions_change")


def daily_totals_with_holidays(
    spark: SparkSession, data_dir: str, start: dt.date | None = None
) -> DataFrame:
    """Return total sales and the holiday count per date, from ``start`` onward if given."""
    sales = read_demand(spark, data_dir)
    if start:
        sales = sales.where(F.col("date") >= start)
    totals = sales.groupBy("date").agg(F.sum("unit_sales").alias("total_sales"))
    return with_holiday_count(totals, read_table(spark, data_dir, "holiday_events"))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales by year and month, to compare seasonality across years."""
    return (
        read_demand(spark, data_dir)
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.sum("unit_sales").alias("total_sales"))
    )


def cluster_weekly_shapes(
    spark: SparkSession, data_dir: str, groups: int = 4
) -> DataFrame:
    """Cluster units by weekly demand profile, as an alternative to segmenting models by store."""
    return group_shapes(weekday_shares(read_demand(spark, data_dir)), groups)


def _build_holiday_panel(
    spark: SparkSession, data_dir: str, limits: StabilityThresholds
) -> DataFrame:
    panel = to_panel(stable_series(read_demand(spark, data_dir), limits))
    return with_holiday_count(panel, read_table(spark, data_dir, "holiday_events"))


def _rank_groups_by_median(series: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute sales statistics by each grouping column and rank that column's values by median sales."""
    keys = ["group_kind", "group_value"]
    unpivoted_df = (
        series.select(
            "unit_sales", *(F.col(name).cast("string") for name in group_cols)
        )
        .unpivot("unit_sales", list(group_cols), *keys)
        .dropna(subset=["group_value"])
    )
    summary = describe_by_group(to_panel(unpivoted_df), keys, "unit_sales")
    ranked_df = with_position(
        summary, ["group_kind"], [F.round("p50", 6), "group_value"]
    )
    return ranked_df.select(
        *keys, F.col("position").cast("int"), *summary.drop(*keys).columns
    )
