import math

import pytest

from shelfcast.functions.errors import clean_forecast, percentage_error

PAIRS = [(10.0, 8.0), (0.0, 0.0), (0.0, 2.0), (4.0, 4.0), (5.0, 6.0)]
INCOMPLETE_PAIRS = [(100.0, None), (None, 100.0), (0.0, None)]


def make_pairs_df(spark, rows):
    return spark.createDataFrame(rows, "actual DOUBLE, prediction DOUBLE")


def test_clean_forecast_clips_negatives_and_rounds_half_to_even(spark):
    raw_df = make_pairs_df(
        spark, [(0.0, value) for value in (7.5, -1.2, 2.5, 4.4, 6.5, -0.0, -0.3, None)]
    )
    cleaned = [str(value) for (value,) in raw_df.select(clean_forecast()).collect()]
    assert cleaned == ["8.0", "0.0", "2.0", "4.0", "6.0", "0.0", "0.0", "None"]


def test_percentage_error_handles_zero_actuals(spark):
    errors = (
        make_pairs_df(spark, PAIRS + INCOMPLETE_PAIRS)
        .select(percentage_error())
        .collect()
    )
    assert [error for (error,) in errors] == [0.2, 0, 1, 0, 0.2, None, None, None]
