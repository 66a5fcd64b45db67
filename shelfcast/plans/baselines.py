"""Backtest folds and error metrics for the baseline forecasts that a trained model must outperform."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.errors import absolute_error, error_summary, wape
from shelfcast.operators.enrichment import with_cluster
from shelfcast.operators.features import (
    featurize,
    label_name,
    labels,
    lags,
    rolling_means,
)
from shelfcast.operators.folds import fold_calendar, split_rows
from shelfcast.operators.joins import join_by_date, lookup_join
from shelfcast.operators.profiling import aggregate_to_rows
from shelfcast.operators.sales import sales_series
from shelfcast.operators.selection import stable_sales_and_calendar
from shelfcast.operators.series import observed_dates
from shelfcast.plans.inputs import read_demand, read_history_series
from shelfcast.settings import FeatureSettings, FoldSettings, StabilityThresholds
from shelfcast.sources.tables import read_table

WEEK = 7
YEAR = 365
LABEL = label_name(WEEK)
WEEK_MEAN = f"unit_sales_roll_mean_w{WEEK}"


def time_folds(
    spark: SparkSession, data_dir: str, folds: FoldSettings = FoldSettings()
) -> DataFrame:
    """Split the dates of the test period into consecutive folds."""
    return fold_calendar(observed_dates(read_demand(spark, data_dir)), folds)


def backtest_splits(
    spark: SparkSession,
    data_dir: str,
    folds: FoldSettings = FoldSettings(),
    limits: StabilityThresholds = StabilityThresholds(),
) -> DataFrame:
    """Return the labelled train and test rows per cluster and fold. A row can appear in several folds."""
    series, calendar = _clustered_series(spark, data_dir, limits)
    labelled_df = featurize(series, labels([WEEK])).where(F.col(LABEL).isNotNull())
    return split_rows(labelled_df, calendar, folds).select(
        "fold", "unit_id", "date", "role", "cluster", LABEL
    )


def trailing_mean_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-unit error metrics for the trailing 7-day mean as a one-week-ahead forecast."""
    features_df = featurize(
        sales_series(read_demand(spark, data_dir)),
        rolling_means([WEEK]) + labels([WEEK]),
    )
    return (
        features_df.groupBy("unit_id")
        .agg(*error_summary(LABEL, WEEK_MEAN))
        .where(F.col("n") > 0)
    )


def baseline_backtest_by_cluster(
    spark: SparkSession,
    data_dir: str,
    folds: FoldSettings = FoldSettings(),
    limits: StabilityThresholds = StabilityThresholds(),
) -> DataFrame:
    """Compute error metrics for three baselines on the same clusters and folds as the model backtest.

    The baselines predict the sales from a week earlier, that week's mean, and the sales from a year earlier.
    """
    series, calendar = _clustered_series(spark, data_dir, limits)
    features_df = featurize(
        series, rolling_means([WEEK]) + lags([YEAR - WEEK]) + labels([WEEK])
    )
    model_names = {
        "unit_sales": "last_week",
        WEEK_MEAN: "mean_7",
        f"unit_sales_lag{YEAR - WEEK}": "year_ago",
    }
    return (
        join_by_date(features_df, fold_calendar(calendar, folds), "inner")
        .withColumnsRenamed(model_names)
        .unpivot(
            ["cluster", "fold", LABEL],
            list(model_names.values()),
            "model",
            "prediction",
        )
        .groupBy("cluster", "fold", "model")
        .agg(*error_summary(LABEL))
        .where(F.col("n") > 0)
    )


def baseline_error_by_horizon(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[int] = FeatureSettings.windows,
    horizons: Sequence[int] = tuple(range(1, WEEK + 1)),
) -> DataFrame:
    """Compute trailing-mean error metrics for every window size and horizon in a single pass."""
    means = rolling_means(windows)

    def build_metrics(window: int, mean_col: str, horizon: int) -> dict[str, Column]:
        abs_error = absolute_error(label_name(horizon), mean_col)
        return {
            "window_rows": F.lit(window),
            "horizon": F.lit(horizon),
            "n": F.count(abs_error),
            "wape": wape(label_name(horizon), mean_col),
            "mae": F.try_divide(F.sum(abs_error), F.count(abs_error)),
        }

    features_df = featurize(
        read_history_series(spark, data_dir), means + labels(horizons)
    )
    metrics = [
        build_metrics(window, col, h)
        for window, col in zip(windows, means.columns)
        for h in horizons
    ]
    return aggregate_to_rows(features_df, metrics).where(F.col("n") > 0)


def perishable_weighted_error(
    spark: SparkSession, data_dir: str, perishable_weight: float = 1.25
) -> DataFrame:
    """Compute each store's unweighted and weighted WAPE, using last week's sales as the forecast.

    Perishable items get a higher weight because excess stock goes to waste.
    """
    products = read_table(spark, data_dir, "products").select("item_nbr", "perishable")
    series = lookup_join(
        sales_series(read_demand(spark, data_dir)), products, ["item_nbr"]
    )
    weight = F.when(F.col("perishable") == 1, perishable_weight).otherwise(1.0)
    return (
        featurize(series, labels([WEEK]))
        .withColumns(
            {
                "actual": weight * F.col(LABEL),
                "prediction": weight * F.col("unit_sales"),
            }
        )
        .groupBy("store_nbr")
        .agg(
            F.count(LABEL).alias("n"),
            wape(LABEL, "unit_sales").alias("wape"),
            wape().alias("weighted_wape"),
        )
        .where(F.col("n") > 0)
    )


def _clustered_series(
    spark: SparkSession, data_dir: str, limits: StabilityThresholds
) -> tuple[DataFrame, DataFrame]:
    """Return the series of stable units that have a cluster, and the calendar of all stable units."""
    sales, calendar = stable_sales_and_calendar(read_demand(spark, data_dir), limits)
    series = sales_series(sales, calendar=calendar)
    return with_cluster(series, read_table(spark, data_dir, "stores")), calendar
