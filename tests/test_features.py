import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.functions.dates import calendar_parts, cyclical_encodings
from shelfcast.operators.features import (
    demand_features,
    featurize,
    labels,
    lags,
    lags_and_ratios,
    rolling_statistics,
    year_ago,
)
from shelfcast.operators.history import history_series, recent_series
from shelfcast.operators.series import to_panel
from shelfcast.plans.features import (
    build_enriched_features,
    build_feature_matrix,
    calendar_features,
)
from shelfcast.settings import FeatureSettings, ColumnRoles
from shelfcast.sources.tables import SCHEMAS
from tests.support import assert_same_rows, day, to_sorted_pandas, to_sorted_tuples


def make_history_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["unit_history"])


def make_series_df(spark, values):
    return history_series(
        make_history_df(spark, [("A", day(n), float(v)) for n, v in enumerate(values)])
    )


def test_panel_has_only_observed_dates_and_sums_duplicates(spark):
    rows = [
        ("A", day(1), 2.0),
        ("A", day(1), 3.0),
        ("A", day(4), 1.0),
        ("B", day(2), 7.0),
    ]
    assert to_sorted_tuples(to_panel(history_series(make_history_df(spark, rows)))) == [
        *[("A", day(1), 5.0), ("A", day(2), 0.0), ("A", day(4), 1.0)],
        *[("B", day(1), 0.0), ("B", day(2), 7.0), ("B", day(4), 0.0)],
    ]


def test_recent_series_keeps_units_with_no_sales_in_window(spark):
    rows = [
        ("old", day(1), 2.0),
        ("A", day(2), 3.0),
        ("A", day(4), 1.0),
        ("A", day(5), 7.0),
    ]
    assert to_sorted_tuples(
        to_panel(recent_series(make_history_df(spark, rows), 2))
    ) == [
        *[("A", day(4), 1.0), ("A", day(5), 7.0)],
        *[("old", day(4), 0.0), ("old", day(5), 0.0)],
    ]


def test_window_features_match_hand_computed_values(spark):
    features = rolling_statistics([3]) + lags_and_ratios(0, 1) + labels([2])
    result = to_sorted_pandas(
        featurize(make_series_df(spark, [4, 0, 0, 0, 6, 3]), features), "date"
    )
    _ = np.nan
    expected = {
        "abs_change": [_, 4, 0, 0, 6, 3],
        "unit_sales_lag0_over_lag1": [_, 0, 1, 1, 2, 0.5],
        "unit_sales_roll_mean_w3": [_, _, 4 / 3, 0, 2, 3],
        "non_zero_unit_sales_roll_mean_w3": [_, _, 4, _, 6, 4.5],
        "unit_sales_roll_std_w3": [_, _, (16 / 3) ** 0.5, 0, 12**0.5, 3],
        "unit_sales_roll_squared_sum_w3": [_, _, 16, 0, 36, 45],
        "unit_sales_roll_nonzero_prop_w3": [_, _, 1 / 3, 0, 1 / 3, 2 / 3],
        "unit_sales_roll_zero_prop_w3": [_, _, 2 / 3, 1, 2 / 3, 1 / 3],
        "unit_sales_roll_q10_w3": [_, _, 0, 0, 0, 0.6],
        "unit_sales_roll_q50_w3": [_, _, 0, 0, 0, 3],
        "unit_sales_roll_q90_w3": [_, _, 3.2, 0, 4.8, 5.4],
        "target_02": [0, 0, 6, 3, _, _],
    }
    pd.testing.assert_frame_equal(
        result[list(expected)], pd.DataFrame(expected, dtype=float)
    )


def test_lag_ratio_is_null_for_negative_sales_after_zero_sales(spark):
    result = featurize(make_series_df(spark, [0, -2, 4]), lags_and_ratios(0, 1))
    assert [
        ratio
        for _, ratio in to_sorted_tuples(result, "date", "unit_sales_lag0_over_lag1")
    ] == [None, None, -2.0]


@pytest.mark.parametrize("level", [0, 1e9])
def test_rolling_statistics_match_numpy_at_any_sales_level(spark, level):
    values = level + np.random.default_rng(3).integers(-2, 9, 60) / 8
    result = to_sorted_pandas(
        featurize(make_series_df(spark, values), rolling_statistics([1, 2, 30])), "date"
    )

    assert result["unit_sales_roll_std_w1"].isna().all()
    for window_size in (2, 30):
        windows = np.lib.stride_tricks.sliding_window_view(values, window_size)
        full_windows = result[window_size - 1 :]
        np.testing.assert_allclose(
            full_windows[f"unit_sales_roll_std_w{window_size}"],
            windows.std(axis=1, ddof=1),
        )
        np.testing.assert_allclose(
            full_windows[f"unit_sales_roll_q90_w{window_size}"],
            np.percentile(windows, 90, axis=1),
            atol=1e-12,
        )


def test_rolling_window_can_exceed_one_year(spark):
    result = featurize(
        make_series_df(spark, range(401)), rolling_statistics([400]), last=3
    )
    assert to_sorted_tuples(result, "unit_sales_roll_mean_w400") == [
        (None,),
        (199.5,),
        (200.5,),
    ]


def test_features_do_not_leak_future_sales(spark):
    values = random.Random(1).choices(range(5), k=30)
    features = (
        rolling_statistics([7]) + lags_and_ratios() + year_ago(period=10, radius=2)
    )
    baseline_df, perturbed_df = (
        featurize(make_series_df(spark, [*values, last_value]), features).where(
            F.col("date") < day(30)
        )
        for last_value in (0, 1000)
    )
    assert_same_rows(baseline_df, perturbed_df)


def test_column_roles_support_custom_names_and_key_type(spark):
    roles = ColumnRoles("sku", "sold on", "pieces")
    history_df = spark.createDataFrame(
        [(7, day(1), 1.0), (7, day(3), 2.0)], ["sku", "sold on", "pieces"]
    )
    features_df = featurize(
        history_series(history_df, roles),
        demand_features(FeatureSettings(roles)),
        roles,
    )
    assert to_sorted_tuples(features_df, "sku", "sold on", "pieces_lag1") == [
        (7, day(1), None),
        (7, day(3), 1.0),
    ]


def test_rejects_invalid_lags_and_window_sizes(spark):
    for build_features in (
        lambda: lags([]),
        lambda: lags([-1]),
        lambda: rolling_statistics([0]),
    ):
        with pytest.raises(ValueError):
            build_features()


def test_calendar_parts_use_iso_week_and_calendar_year(spark):
    dates_df = spark.createDataFrame([(dt.date(2016, 1, 1),)], "date DATE")
    row = dates_df.withColumns(
        calendar_parts("date") | cyclical_encodings("date", ["week"])
    ).first()
    assert (row.year, row.week, row.dayofweek) == (2016, 53, 4)
    assert row.week_sin == pytest.approx(np.sin(2 * np.pi / 52))


def test_only_supported_calendar_parts_are_encoded(spark, small_dir):
    assert calendar_features(spark, small_dir, ["month"]).columns[-3:] == [
        "week",
        "month_sin",
        "month_cos",
    ]
    with pytest.raises(ValueError, match="quarter"):
        calendar_features(spark, small_dir, ["month", "quarter"])
