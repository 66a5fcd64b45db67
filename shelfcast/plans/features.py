"""Jobs that build feature and label tables, either per feature group or as a full feature matrix."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import CYCLE_LENGTHS, calendar_parts, cyclical_encodings
from shelfcast.models.demand import DemandInputs
from shelfcast.models.learners import impute, filter_labelled
from shelfcast.operators.encoding import encoded_name, with_encodings
from shelfcast.operators.enrichment import CATEGORIES, enriched_features
from shelfcast.operators.features import (
    demand_features,
    featurize,
    labels,
    lags_and_ratios,
    rolling_statistics,
    year_ago,
)
from shelfcast.operators.history import history_dates, history_series
from shelfcast.operators.holidays import with_holiday_distances
from shelfcast.operators.series import observed_dates, to_panel
from shelfcast.plans.inputs import read_history_series, read_modelled_series
from shelfcast.settings import FeatureSettings, FoldSettings, StabilityThresholds
from shelfcast.sources.folders import resolve_output_folder
from shelfcast.sources.tables import read_table


def calendar_features(
    spark: SparkSession, data_dir: str, parts: Sequence[str] = tuple(CYCLE_LENGTHS)
) -> DataFrame:
    """Extract date parts for every date with sales, with sine and cosine encodings of the given ``parts``."""
    columns = {
        "date_text": F.date_format("date", "yyyy-MM-dd"),
        **calendar_parts("date"),
        **cyclical_encodings("date", parts),
    }
    return observed_dates(read_table(spark, data_dir, "daily_sales")).withColumns(
        columns
    )


def rolling_features(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = FeatureSettings.windows
) -> DataFrame:
    """Compute rolling level, dispersion and intermittency statistics per unit for each row-based window."""
    return featurize(read_history_series(spark, data_dir), rolling_statistics(windows))


def lag_features(
    spark: SparkSession, data_dir: str, first: int = 0, last: int = 14
) -> DataFrame:
    """Compute each unit's lagged sales and the ratios between consecutive lags."""
    return featurize(read_history_series(spark, data_dir), lags_and_ratios(first, last))


def year_ago_lags(
    spark: SparkSession, data_dir: str, period: int = 365, radius: int = 7
) -> DataFrame:
    """Compute each unit's sales lags around the same date last year, spanning two weeks by default."""
    return featurize(read_history_series(spark, data_dir), year_ago(period, radius))


def horizon_labels(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = tuple(range(1, 8))
) -> DataFrame:
    """Add each unit's future sales as one label column per forecast horizon."""
    return featurize(read_history_series(spark, data_dir), labels(horizons))


def holiday_distance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history panel with the days until the next holiday and since the previous one."""
    history = read_table(spark, data_dir, "unit_history")
    events = read_table(spark, data_dir, "holiday_events")
    return with_holiday_distances(
        to_panel(history_series(history)), history_dates(history), events
    )


def category_target_encoding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prior_before: dt.date = FoldSettings.test_start,
    limits: StabilityThresholds = StabilityThresholds(),
) -> DataFrame:
    """Target-encode the stable panel's five categories using the smoothed mean of sales on earlier dates."""
    series = read_modelled_series(spark, data_dir, limits)
    encoded_df = with_encodings(
        series, CATEGORIES, prior_before, resolve_output_folder(spark, output_dir)
    )
    return to_panel(
        encoded_df.select("unit_id", "date", *map(encoded_name, CATEGORIES))
    )


def build_feature_matrix(
    spark: SparkSession, data_dir: str, features: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Build the history panel with all lag, year-ago, rolling and calendar features (91 columns)."""
    return featurize(read_history_series(spark, data_dir), demand_features(features))


def build_enriched_features(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[int] = FeatureSettings.windows,
    horizons: Sequence[int] = (FeatureSettings.horizon,),
    limits: StabilityThresholds = StabilityThresholds(),
) -> DataFrame:
    """Build the backtest input: the stable panel with item, store, promotion, holiday and label columns."""
    series = read_modelled_series(spark, data_dir, limits)
    events = read_table(spark, data_dir, "holiday_events")
    return enriched_features(series, events, windows, horizons)


def training_rows(
    spark: SparkSession, data_dir: str, features: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Return the demand model's training set: 83 features (missing values imputed as -999) and the label."""
    inputs = DemandInputs(features)
    features_df = featurize(
        read_history_series(spark, data_dir),
        inputs.features + labels([features.horizon]),
    )
    return impute(filter_labelled(features_df, inputs.label), inputs.names)


def forecast_rows(
    spark: SparkSession, data_dir: str, features: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Return the demand model's inference set: the same features as in training, for the unlabelled rows."""
    inputs = DemandInputs(features)
    series = inputs.latest_series(
        read_table(spark, data_dir, "unit_history"), features.horizon
    )
    features_df = featurize(series, inputs.features, last=features.horizon)
    return impute(features_df, inputs.names)
