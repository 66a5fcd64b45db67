import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.operators.distribution import DECILES, describe_by_group
from shelfcast.operators.histograms import date_histogram, histogram, trim_tails
from shelfcast.plans.evaluation import approx_error_quantiles
from shelfcast.plans.inputs_sql import VALID_SALES_CTES, FORECAST_ACTUAL_CTES
from shelfcast.plans.profiling import approx_monthly_coverage, approx_sales_deciles
from tests.support import day, to_sorted_pandas, run_sql, to_sorted_tuples

PERCENTS = (0, 1, 10, 50, 95, 100)


def assert_summary_matches_numpy(spark, groups, direct_limit):
    rows = [
        {"key": key, "value": float(value)}
        for key, values in groups.items()
        for value in values
    ]
    table = pa.Table.from_pylist(
        rows, pa.schema([("key", pa.string()), ("value", pa.float64())])
    )
    summary = describe_by_group(
        spark.createDataFrame(table),
        ["key"],
        "value",
        PERCENTS,
        direct_limit=direct_limit,
    ).collect()

    assert len(summary) == len(groups)
    for row in summary:
        values = np.array(groups[row.key], dtype=float)
        tolerance = {"rel": 1e-9, "abs": 1e-13 * np.abs(values).max() + 1e-150}
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.mean == pytest.approx(values.mean(), **tolerance)
        assert row.std == (
            pytest.approx(values.std(ddof=1), **tolerance) if row.n > 1 else None
        )
        for percent in PERCENTS:
            actual = row[f"p{percent}"]
            assert actual == pytest.approx(np.percentile(values, percent), **tolerance)
            lower_index, remainder = divmod(percent * (len(values) - 1), 100)
            assert (
                np.sort(values)[lower_index]
                <= actual
                <= np.sort(values)[lower_index + bool(remainder)]
            )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.floats(-1e12, 1e12), min_size=1), min_size=8))
def test_bucketed_percentiles_are_exact_for_arbitrary_values(spark, groups):
    assert_summary_matches_numpy(
        spark, {str(i): values for i, values in enumerate(groups)}, 0
    )


def test_histogram_includes_max_in_last_bin_and_handles_constant_values(spark):
    rows = [("a", v) for v in (0.0, 0.5, 0.6, 1.0, None)] + [("b", 3.0)] * 2
    df = spark.createDataFrame(rows, "key STRING, value DOUBLE")
    assert to_sorted_tuples(histogram(df, "key", "value", bins=2)) == [
        *[("a", 0, 0.0, 1, 0.25), ("a", 1, 0.5, 3, 0.75)],
        ("b", 0, 3.0, 2, 1.0),
    ]
    single_date_df = spark.createDataFrame([(day(1),)] * 2, "date DATE")
    assert to_sorted_tuples(date_histogram(single_date_df)) == [(0, 2, day(1), day(1))]


def test_trim_tails_drops_value_equal_to_percentile(spark):
    df = spark.createDataFrame(
        [(key, float(v)) for key in "ab" for v in range(21)], ["key", "value"]
    )
    trimmed_max_df = trim_tails(df, "key", "value", ["a"]).groupBy("key").max("value")
    assert to_sorted_tuples(trimmed_max_df) == [("a", 18.0), ("b", 20.0)]


def assert_rank_error_bounded(summary, values, keys, percents):
    groups = dict(list(values.groupby(keys)["value"]))
    assert len(summary) == len(groups)
    for row in summary:
        group = groups[tuple(row[key] for key in keys)]
        assert row.n == len(group)
        for percent in percents:
            estimate = row[f"p{percent}"]
            assert (group <= estimate + 1e-9).mean() >= percent / 100 - 0.01
            assert (group < estimate - 1e-9).mean() <= percent / 100 + 0.01


@pytest.mark.parametrize("tables", ["awkward_dir", "large_dir"])
def test_approx_percentile_rank_error_is_within_one_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sales = run_sql(
        data_dir,
        f"WITH {VALID_SALES_CTES} SELECT item_nbr, unit_sales AS value FROM kept",
    )
    errors = run_sql(
        data_dir,
        f"WITH {FORECAST_ACTUAL_CTES} SELECT model, month, ape AS value FROM pairs",
    )

    deciles = approx_sales_deciles(spark, data_dir).collect()
    assert_rank_error_bounded(deciles, sales.to_pandas(), ["item_nbr"], DECILES)
    assert all(list(row[2:]) == sorted(row[2:]) for row in deciles)
    quantiles = approx_error_quantiles(spark, data_dir).collect()
    assert_rank_error_bounded(
        quantiles, errors.to_pandas(), ["model", "month"], (10, 50, 90)
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "large_dir"])
def test_coverage_estimates_are_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = run_sql(
        data_dir,
        f"""WITH {VALID_SALES_CTES}
        SELECT year(start) AS year, month(start) AS month, count(*) AS n_rows,
               count(DISTINCT item_nbr) AS n_items, count(DISTINCT store_nbr) AS n_stores,
               count(DISTINCT unit_id) AS n_units,
               (SELECT count(DISTINCT unit_id) FROM kept WHERE date < start + INTERVAL 1 MONTH)
                   AS units_to_date
        FROM (SELECT *, date_trunc('month', date) AS start FROM kept) GROUP BY start ORDER BY start""",
    ).to_pandas()
    estimated = to_sorted_pandas(
        approx_monthly_coverage(spark, data_dir), "year", "month"
    )

    exact_columns = ["year", "month", "n_rows"]
    assert (estimated[exact_columns] == exact[exact_columns]).all(axis=None)
    assert ((estimated - exact).abs() <= (0.05 * exact).clip(lower=2)).all(axis=None)
