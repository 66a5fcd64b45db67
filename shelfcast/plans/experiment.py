"""Jobs that compare boosted trees with a random forest, per unit group and time fold.

For both learners, item and store categories are target-encoded as the mean sales on earlier dates,
regardless of cardinality.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.errors import clean_forecast
from shelfcast.models.backtest import backtest
from shelfcast.models.learners import Boosting, Forest, Learner, with_feature_array
from shelfcast.operators.accuracy import percentage_error_report
from shelfcast.operators.encoding import with_encodings
from shelfcast.operators.enrichment import (
    CATEGORIES,
    enriched_features,
    with_products,
    with_stores,
)
from shelfcast.operators.features import label_name
from shelfcast.operators.folds import split_rows
from shelfcast.operators.sales import UNIT, drop_returns, sales_series
from shelfcast.operators.selection import stable_sales
from shelfcast.operators.series import series_calendar, to_panel
from shelfcast.plans.inputs import read_modelled_series
from shelfcast.settings import (
    FeatureSettings,
    FoldSettings,
    StabilityThresholds,
    require,
)
from shelfcast.sources.folders import (
    join_path,
    get_path_fingerprint,
    resolve_output_folder,
    scratch_folder,
    session_setting,
)
from shelfcast.sources.stages import Stage, run_stage
from shelfcast.sources.tables import read_table, write_table, table_path

MODEL_TAGS = {Boosting: "CB", Forest: "RF"}
GROUP_COLUMNS = ("cluster", *UNIT, *CATEGORIES)

# Approximate maximum number of feature rows per sort task (about 200 MB).
SORT_TASK_ROWS = 250_000

# Whole-stage codegen would fuse the feature scan with each fit's filter, so the code would be recompiled for
# every query and rarely benefit from JIT warm-up. Operators with more columns than this limit skip
# whole-stage codegen and use generated code that all fits share.
FUSED_COLUMNS = "spark.sql.codegen.maxFields"
MOST_FUSED_COLUMNS = 50


@dataclass(frozen=True)
class ExperimentConfig:
    """All settings that affect the results of the model comparison.

    One model is fitted per value of the item or store column ``group``. Units with a null group are excluded.
    """

    limits: StabilityThresholds = StabilityThresholds()
    windows: tuple[int, ...] = FeatureSettings.windows
    horizons: tuple[int, ...] = (FeatureSettings.horizon,)
    folds: FoldSettings = FoldSettings()
    boosting: Boosting = Boosting(rounds=500, max_depth=4)
    forest: Forest = Forest(trees=100, max_depth=4)
    group: str = "cluster"

    def __post_init__(self) -> None:
        require(
            self.group in GROUP_COLUMNS, f"group by one of {', '.join(GROUP_COLUMNS)}"
        )


def backtest_boosting_by_cluster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: ExperimentConfig = ExperimentConfig(),
) -> DataFrame:
    """Write the boosted trees' out-of-sample forecasts and the actuals to ``forecasts_cb``."""
    return _run_and_save_backtest(
        spark, data_dir, output_dir, experiment.boosting, experiment
    )


def backtest_forest_by_cluster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: ExperimentConfig = ExperimentConfig(),
) -> DataFrame:
    """Write the random forest's out-of-sample forecasts and the actuals to ``forecasts_rf``."""
    return _run_and_save_backtest(
        spark, data_dir, output_dir, experiment.forest, experiment
    )


def run_experiment_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: ExperimentConfig = ExperimentConfig(),
) -> DataFrame:
    """Run the full pipeline from raw sales and return one row of error metrics per model.

    The selected sales, series, panel, features and each model's forecasts are materialized as stages. A rerun
    with the same ``output_dir`` skips every stage whose inputs and settings are unchanged.
    """
    stage_dir = resolve_output_folder(spark, output_dir)
    folds = experiment.folds
    sales, products, stores, events = (
        Stage(
            read_table(spark, data_dir, name),
            get_path_fingerprint(spark, table_path(data_dir, name)),
        )
        for name in ("daily_sales", "products", "stores", "holiday_events")
    )

    def select_stable_sales() -> DataFrame:
        return stable_sales(drop_returns(sales.rows), experiment.limits)

    def build_series() -> DataFrame:
        zero_filled_df = sales_series(selected.rows, promotion=True)
        return with_stores(with_products(zero_filled_df, products.rows), stores.rows)

    def build_features() -> DataFrame:
        # Sort by group and date so that each fit reads only the data pages matching its filter.
        df = model_features(
            series.rows, events.rows, experiment, work_dir, _sort_task_count(panel.rows)
        )
        return df.sortWithinPartitions(experiment.group, "date")

    def run_forecast_stage(learner: Learner) -> DataFrame:
        def fit_and_predict() -> DataFrame:
            # Coalesce because every partition initializes the generated code, even if it has no matching rows.
            coalesced_df = features.rows.coalesce(spark.sparkContext.defaultParallelism)
            with session_setting(spark, FUSED_COLUMNS, MOST_FUSED_COLUMNS):
                return _forecast_by_target_date(
                    coalesced_df, series.rows, learner, experiment, work_dir
                )

        settings = (learner, folds, experiment.group)
        return run_stage(
            spark,
            stage_dir,
            forecast_table_name(learner),
            fit_and_predict,
            [features],
            settings,
        ).rows

    selected = run_stage(
        spark,
        stage_dir,
        "selected_sales",
        select_stable_sales,
        [sales],
        experiment.limits,
    )
    series = run_stage(
        spark, stage_dir, "series", build_series, [selected, products, stores]
    )
    panel = run_stage(
        spark, stage_dir, "panel", lambda: to_panel(series.rows), [series]
    )
    with scratch_folder(spark) as work_dir:
        feature_settings = (experiment.windows, experiment.horizons, folds.test_start)
        features = run_stage(
            spark,
            stage_dir,
            "features",
            build_features,
            [series, events],
            feature_settings,
        )
        forecasts = run_forecast_stage(experiment.boosting).unionByName(
            run_forecast_stage(experiment.forest)
        )
    return _compare_models(backtest_pairs(forecasts, experiment.horizons))


def model_features(
    series: DataFrame,
    events: DataFrame,
    experiment: ExperimentConfig,
    work_dir: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Build the enriched features of the series, including target encodings for the five categories.

    If ``num_partitions`` is set, the series are range-partitioned by group and unit before being expanded
    into wide feature rows.
    """
    encoded_df = with_encodings(
        series, CATEGORIES, experiment.folds.test_start, work_dir
    )
    if num_partitions:
        encoded_df = encoded_df.repartitionByRange(
            num_partitions, experiment.group, *UNIT
        )
    return enriched_features(
        encoded_df, events, experiment.windows, experiment.horizons
    )


def backtest_groups(
    features: DataFrame,
    series: DataFrame,
    group_cols: Sequence[str],
    learner: Learner,
    experiment: ExperimentConfig,
    work_dir: str,
) -> DataFrame:
    """Run ``backtest`` on the output of ``model_features``, fitting one model per group.

    Each forecast's ``date`` is its origin plus the horizon in days, and ``model`` and ``horizont`` columns
    are added. ``unit_sales`` holds the sales at the forecast origin and the label holds the actual.
    """
    passthrough_cols = [
        "unit_id",
        "date",
        "unit_sales",
        *map(label_name, experiment.horizons),
        *group_cols,
    ]
    feature_cols = [
        name
        for name in features.columns
        if name not in (*passthrough_cols, *GROUP_COLUMNS)
    ]
    splits = split_rows(
        with_feature_array(features, feature_cols, passthrough_cols),
        series_calendar(series),
        experiment.folds,
    )
    tag = MODEL_TAGS[type(learner)]
    return backtest(
        splits, learner, experiment.horizons, join_path(work_dir, tag), group_cols
    ).withColumns(
        {
            "date": F.date_add("date", F.col("horizon")),
            "horizont": F.format_string("%02d", "horizon"),
            "model": F.lit(tag),
        }
    )


def backtest_pairs(
    forecasts: DataFrame, horizons: Sequence[int] = ExperimentConfig.horizons
) -> DataFrame:
    """Clean backtest forecasts and add the ``actual`` column for the ``operators.accuracy`` reports."""
    label_exprs = (
        F.when(F.col("horizont").cast("int") == h, F.col(label_name(h)))
        for h in horizons
    )
    return forecasts.withColumns(
        {"actual": F.coalesce(*label_exprs), "prediction": clean_forecast()}
    )


def forecast_table_name(learner: Learner) -> str:
    """Return the name of the table that stores a learner's backtest forecasts."""
    return f"forecasts_{MODEL_TAGS[type(learner)].lower()}"


def _sort_task_count(panel: DataFrame) -> int:
    """Return the smallest multiple of the core count that keeps rows per task within ``SORT_TASK_ROWS``."""
    num_cores = panel.sparkSession.sparkContext.defaultParallelism
    return num_cores * max(math.ceil(panel.count() / (num_cores * SORT_TASK_ROWS)), 1)


def _compare_models(pairs: DataFrame) -> DataFrame:
    totals_df = pairs.groupBy("model").agg(
        F.count_distinct("unit_id").alias("n_units"),
        F.count("*").alias("test_rows"),
        F.sum("actual").alias("actual_total"),
    )
    metrics_df = percentage_error_report(pairs, ["model"]).select(
        "model", "wape", "median_ape"
    )
    return totals_df.join(metrics_df, "model", "left")


def _forecast_by_target_date(
    features: DataFrame,
    series: DataFrame,
    learner: Learner,
    experiment: ExperimentConfig,
    work_dir: str,
) -> DataFrame:
    group_col = experiment.group
    label_cols = map(label_name, experiment.horizons)
    forecasts = backtest_groups(
        features.dropna(subset=[group_col]),
        series,
        [group_col],
        learner,
        experiment,
        work_dir,
    )
    return forecasts.select(
        "unit_id",
        "date",
        "unit_sales",
        *label_cols,
        group_col,
        "prediction",
        "horizont",
        "model",
    )


def _run_and_save_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    learner: Learner,
    experiment: ExperimentConfig,
) -> DataFrame:
    series = read_modelled_series(spark, data_dir, experiment.limits)
    with scratch_folder(spark) as work_dir:
        features = model_features(
            series, read_table(spark, data_dir, "holiday_events"), experiment, work_dir
        )
        forecasts = _forecast_by_target_date(
            features, series, learner, experiment, work_dir
        )
        return write_table(
            forecasts,
            resolve_output_folder(spark, output_dir),
            forecast_table_name(learner),
        )
