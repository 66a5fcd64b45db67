"""Compute sales activity metrics per unit and select the stable units for modelling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.values import unit_key
from shelfcast.operators.enrichment import with_cluster
from shelfcast.operators.histograms import BINS, histogram, trim_tails
from shelfcast.operators.profiling import aggregate_to_rows
from shelfcast.operators.sales import with_sale_gaps
from shelfcast.operators.selection import (
    activity,
    unit_activity_with_regularity,
    stability_conditions,
    stable_sales,
    stable_units,
)
from shelfcast.plans.inputs import read_demand
from shelfcast.settings import StabilityThresholds
from shelfcast.sources.folders import checkpoint, resolve_output_folder
from shelfcast.sources.tables import read_table, write_table


def sale_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the unit's previous sale date and the gap in days."""
    return with_sale_gaps(read_demand(spark, data_dir)).select(
        "id", unit_key().alias("unit_id"), "date", "previous_sell", "date_delta"
    )


def unit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's sales frequency, regularity, date coverage and recency."""
    return unit_activity_with_regularity(read_demand(spark, data_dir)).select(
        unit_key().alias("unit_id"),
        *("sale_dates", "first_date", "last_date"),
        *("mean_gap", "gap_variance", "presence", "recency_days"),
    )


def unit_activity_histograms(
    spark: SparkSession, data_dir: str, bins: int = BINS
) -> DataFrame:
    """Build histograms of the three selection metrics across units, to help tune their thresholds.

    Mean gap and recency are long-tailed, so they are trimmed at the 95th percentile.
    """
    metric_cols = ["mean_gap", "presence", "recency_days"]
    unit_metrics = checkpoint(
        activity(read_demand(spark, data_dir)).select(metric_cols)
    )
    unpivoted = unit_metrics.unpivot([], metric_cols, "measure", "value")
    trimmed = trim_tails(unpivoted, "measure", "value", ["mean_gap", "recency_days"])
    return histogram(trimmed, "measure", "value", bins).withColumnRenamed(
        "n", "n_units"
    )


def selection_funnel(
    spark: SparkSession,
    data_dir: str,
    limits: StabilityThresholds = StabilityThresholds(),
) -> DataFrame:
    """Report the units and share of sales that meet each selection criterion and all three combined."""

    def build_metrics(criterion: str, condition: Column) -> dict[str, Column]:
        passing_sales = F.sum(F.when(condition, F.col("total_sales")).otherwise(0.0))
        return {
            "criterion": F.lit(criterion),
            "n_units": F.count_if(condition),
            "unit_share": F.try_divide(F.count_if(condition), F.count("*")),
            "sales_share": F.try_divide(passing_sales, F.sum("total_sales")),
        }

    conditions = {"all": F.lit(True), **stability_conditions(limits)}
    metrics = [
        build_metrics(criterion, condition)
        for criterion, condition in conditions.items()
    ]
    return aggregate_to_rows(activity(read_demand(spark, data_dir)), metrics)


def select_stable_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: StabilityThresholds = StabilityThresholds(),
) -> DataFrame:
    """Write the sales of units that meet the frequency, coverage and recency thresholds to ``selected_sales``."""
    selected = stable_sales(read_demand(spark, data_dir), limits).select(
        "id",
        unit_key().alias("unit_id"),
        "date",
        "store_nbr",
        "item_nbr",
        "unit_sales",
        "onpromotion",
    )
    return write_table(
        selected, resolve_output_folder(spark, output_dir), "selected_sales"
    )


def cluster_unit_counts(
    spark: SparkSession,
    data_dir: str,
    limits: StabilityThresholds = StabilityThresholds(),
) -> DataFrame:
    """Count the stable units per store cluster, which gives the size of each backtest group."""
    units = stable_units(activity(read_demand(spark, data_dir)), limits)
    clustered = with_cluster(units, read_table(spark, data_dir, "stores"))
    return clustered.groupBy("cluster").agg(F.count("*").alias("n_units"))
