import datetime as dt
import logging
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from shelfcast.models.learners import FEATURES_COLUMN, Boosting, FitPartitioning, Forest
from shelfcast.plans.baselines_sql import BACKTEST_SPLITS
from shelfcast.plans.experiment import (
    ExperimentConfig,
    backtest_boosting_by_cluster,
    backtest_forest_by_cluster,
    run_experiment_end_to_end,
)
from shelfcast.plans.features_sql import (
    BUILD_ENRICHED_FEATURES,
    CATEGORY_TARGET_ENCODING,
)
from shelfcast.settings import FoldSettings
from shelfcast.sources.folders import list_folder, get_shared_root
from tests.made_up import FIRST
from tests.support import (
    SMALL_MODEL,
    assert_same_rows,
    day,
    to_sorted_pandas,
    run_sql,
    to_sorted_tuples,
    write_tables,
)

KEY_COLUMNS = ["unit_id", "date"]
TINY_EXPERIMENT = ExperimentConfig(
    boosting=Boosting(rounds=2, max_depth=2), forest=Forest(trees=3, max_depth=2)
)


def expected_test_rows(data_dir):
    """Return the test rows, shifted to their target date, with the mean training label per cluster and fold."""
    splits = run_sql(data_dir, BACKTEST_SPLITS).to_pandas()
    train_means = (
        splits[splits["role"] == "train"]
        .groupby(["cluster", "fold"])["target_07"]
        .mean()
    )
    test_rows = splits[splits["role"] == "test"].join(
        train_means.rename("mean_label"), on=["cluster", "fold"]
    )
    return test_rows.assign(date=test_rows["date"] + dt.timedelta(7)).sort_values(
        KEY_COLUMNS, ignore_index=True
    )


def test_both_models_cover_all_test_rows_and_beat_mean_baseline(
    spark, medium_dir, tmp_path
):
    config = ExperimentConfig(boosting=replace(SMALL_MODEL, max_depth=4))
    comparison = to_sorted_pandas(
        run_experiment_end_to_end(spark, medium_dir, tmp_path, config), "model"
    )
    expected = expected_test_rows(medium_dir)
    actual = expected["target_07"]

    assert list(comparison["model"]) == ["CB", "RF"]
    for model, *metrics in comparison.itertuples(index=False):
        forecasts = to_sorted_pandas(
            spark.read.parquet(str(tmp_path / f"forecasts_{model.lower()}.parquet")),
            *KEY_COLUMNS,
        )
        assert forecasts[[*KEY_COLUMNS, "cluster"]].equals(
            expected[[*KEY_COLUMNS, "cluster"]]
        )
        np.testing.assert_allclose(forecasts["target_07"], actual)
        assert (
            set(forecasts["horizont"]) == {"07"}
            and np.isfinite(forecasts["prediction"]).all()
        )

        abs_error = (actual - forecasts["prediction"].clip(lower=0).round()).abs()
        ape = (abs_error / actual).where(actual != 0, np.sign(abs_error))
        totals = [expected["unit_id"].nunique(), len(actual), actual.sum()]
        assert metrics == pytest.approx(
            [*totals, abs_error.sum() / actual.sum(), ape.median()]
        )
        assert abs_error.sum() < 0.8 * (actual - expected["mean_label"]).abs().sum()


def test_interrupted_run_resumes_with_same_result(
    spark, awkward_dir, tmp_path, monkeypatch, caplog
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    def list_scratch_folders():
        return {
            name
            for name in list_folder(spark, get_shared_root(spark))
            if "scratch" in name
        }

    scratch_before = list_scratch_folders()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Forest, "fit", raise_interrupt)
        run_experiment_end_to_end(spark, awkward_dir, tmp_path, TINY_EXPERIMENT)
    caplog.clear()
    with caplog.at_level(logging.INFO, "shelfcast"):
        run_experiment_end_to_end(spark, awkward_dir, tmp_path, TINY_EXPERIMENT)

    completed_stages = ("selected_sales", "series", "panel", "features", "forecasts_cb")
    assert caplog.messages == [
        *(f"stage {name} is already complete" for name in completed_stages),
        *(
            "Forest: cluster 1 is done",
            "Forest: cluster 10 is done",
            "stage forecasts_rf is stored",
        ),
    ]
    stage_outputs = {
        path.stem: spark.read.parquet(str(path)) for path in tmp_path.iterdir()
    }
    assert (
        set(stage_outputs) == {*completed_stages, "forecasts_rf"}
        and list_scratch_folders() == scratch_before
    )
    encodings = run_sql(awkward_dir, CATEGORY_TARGET_ENCODING)
    assert_same_rows(
        stage_outputs["features"].select(encodings.column_names), encodings
    )
    base_features_df = stage_outputs["features"].drop(
        *encodings.drop(KEY_COLUMNS).column_names
    )
    assert_same_rows(base_features_df, run_sql(awkward_dir, BUILD_ENRICHED_FEATURES))
    assert_same_rows(
        stage_outputs["forecasts_cb"],
        backtest_boosting_by_cluster(spark, awkward_dir, None, TINY_EXPERIMENT),
    )
    assert_same_rows(
        stage_outputs["forecasts_rf"],
        backtest_forest_by_cluster(spark, awkward_dir, None, TINY_EXPERIMENT),
    )


def test_models_use_87_features_and_fold_without_history_predicts_null(
    spark, awkward_dir, monkeypatch
):
    feature_counts, original_fit = [], Boosting.fit

    def spy_fit(*args):
        model = original_fit(*args)
        feature_counts.append(model.numFeatures)
        return model

    monkeypatch.setattr(Boosting, "fit", spy_fit)
    config = replace(
        TINY_EXPERIMENT, horizons=(1, 7), folds=FoldSettings(FIRST, fold_dates=300)
    )
    forecasts = backtest_boosting_by_cluster(spark, awkward_dir, None, config)

    assert feature_counts == [87] * 4
    null_predictions = forecasts.where(F.col("prediction").isNull()).groupBy(
        "unit_id", "horizont"
    )
    summary = (
        null_predictions.agg(F.min("date"), F.count("*")).drop("unit_id").distinct()
    )
    assert to_sorted_tuples(summary) == [
        ("01", FIRST + dt.timedelta(1), 300),
        ("07", FIRST + dt.timedelta(7), 300),
    ]


@pytest.mark.parametrize(
    "job", [backtest_boosting_by_cluster, backtest_forest_by_cluster]
)
def test_backtest_handles_single_training_row(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path,
        daily_sales=[(n, day(n), 1, 1, 5.0, None) for n in range(10)],
        products=[(1, "DAIRY", 1, 0)],
        stores=[(1, None, "State", "local", 1)],
        holiday_events=[],
    )
    forecasts = to_sorted_pandas(
        job(
            spark, data_dir, None, replace(TINY_EXPERIMENT, folds=FoldSettings(day(1)))
        ),
        "date",
    )
    assert (
        list(forecasts["date"]) == [day(8), day(9)]
        and forecasts["prediction"].between(0, 5).all()
    )


def test_comparison_is_empty_without_stable_units(spark, empty_dir):
    assert run_experiment_end_to_end(spark, empty_dir).collect() == []


@pytest.mark.parametrize("classes", [5, 200])
def test_target_encoded_category_is_numeric_at_any_cardinality(
    spark, tmp_path, monkeypatch, classes
):
    fit_calls, original_fit = [], Boosting.fit

    def spy_fit(learner, train_df, label):
        fit_calls.append(
            (
                train_df.schema[FEATURES_COLUMN].metadata["ml_attr"]["attrs"],
                train_df.collect(),
            )
        )
        return original_fit(learner, train_df, label)

    monkeypatch.setattr(Boosting, "fit", spy_fit)
    data_dir = write_tables(
        tmp_path,
        daily_sales=[
            (100 * item + n, day(n), 1, item, float(item), None)
            for item in range(classes)
            for n in range(11)
        ],
        products=[(item, "DAIRY", item, 0) for item in range(classes)],
        stores=[(1, "City", "State", "local", None)],
        holiday_events=[],
    )
    forecasts = backtest_boosting_by_cluster(
        spark,
        data_dir,
        None,
        replace(TINY_EXPERIMENT, folds=FoldSettings(day(2)), group="family"),
    )

    ((attributes, rows),), prior = fit_calls, (classes - 1) / 2
    (index,) = (
        feature["idx"]
        for feature in attributes["numeric"]
        if feature["name"] == "class_encoded"
    )
    assert list(attributes) == ["numeric"] and len(attributes["numeric"]) == 87
    assert {row[FEATURES_COLUMN][index] for row in rows} == {
        prior,
        *((item + prior) / 2 for item in range(classes)),
    }
    assert to_sorted_tuples(forecasts, "family") == [("DAIRY",)] * 2 * classes


@pytest.mark.parametrize(
    ("training_rows", "cores", "tasks"),
    [(5, 8, 1), (35, 8, 3), (500, 8, 8), (500, 2, 5)],
)
def test_fit_partition_count_scales_with_rows_and_cores(
    spark, training_rows, cores, tasks
):
    repartitioned_df = FitPartitioning(10, 100, cores).deal_out(
        spark.range(50), training_rows, "id"
    )
    assert repartitioned_df.rdd.getNumPartitions() == tasks


def test_feature_files_are_sorted_by_group_and_date(spark, tmp_path):
    units = [
        (store, item)
        for store in (1, 2)
        for item in range(spark.sparkContext.defaultParallelism + 1)
    ]
    sales = [
        (day(n), store, item, 5.0, None) for store, item in units for n in range(10)
    ]
    data_dir = write_tables(
        tmp_path,
        daily_sales=[(sale_id, *sale) for sale_id, sale in enumerate(sales)],
        products=[(1, "DAIRY", 1, 0)],
        stores=[(store, None, "State", "local", store) for store in (1, 2)],
        holiday_events=[],
    )
    run_experiment_end_to_end(
        spark,
        data_dir,
        tmp_path / "run",
        replace(TINY_EXPERIMENT, folds=FoldSettings(day(1))),
    )

    files = (tmp_path / "run" / "features.parquet").glob("part-*")
    keys_per_file = [
        [(row["cluster"], row["date"]) for row in pq.read_table(file).to_pylist()]
        for file in files
    ]
    assert keys_per_file == list(map(sorted, keys_per_file)) and sum(
        map(len, keys_per_file)
    ) == len(sales)
