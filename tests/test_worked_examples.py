"""Check report jobs against hand-computed results on small tables. All test data is synthetic."""

import hashlib
from math import inf, nan

import pytest

from shelfcast.jobs import discover_jobs
from tests.support import day, to_sorted_tuples, write_tables

JOBS = discover_jobs()


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: JOBS[name](spark, write_tables(tmp_path, **tables))


def make_sales_rows(sales_by_unit):
    """Build sales rows from {(item, store): daily quantities starting at day 1}, skipping None values."""
    rows = [
        (day(n), store, item, qty)
        for (item, store), sales in sales_by_unit.items()
        for n, qty in enumerate(sales, 1)
    ]
    return [
        (row_id, *row, None) for row_id, row in enumerate(rows) if row[-1] is not None
    ]


def make_forecast_log_rows(*forecasts):
    """Build forecast log rows from (unit, day number, model, prediction) tuples."""
    return [
        (unit, day(n), model, day(0), prediction)
        for unit, n, model, prediction in forecasts
    ]


def test_oil_correlation_uses_totals_of_stable_units_in_known_stores(run):
    sales_by_unit = {
        (1, 1): [1, 1, 1, 5, 5],
        (2, 1): [0, 1, 2, 9, 9],
        (3, 1): [50],
        (1, 9): [70, 0, 0, 0, 0],
    }
    prices = [
        (day(n), price)
        for n, price in {1: 40.0, 2: 60.0, 3: 50.0, 4: None, 5: nan, 6: 99.0}.items()
    ]
    result = run(
        "oil_sales_correlation",
        daily_sales=make_sales_rows(sales_by_unit),
        stores=[(1, None, None, None, None)],
        oil_prices=prices,
    )
    assert to_sorted_tuples(result) == [(3, pytest.approx(0.5))]


def test_transactions_change_is_null_when_previous_count_is_missing_zero_or_null(run):
    counts = [
        (1, 100),
        (2, 150),
        (2, 150),
        (9, 75),
        (10, None),
        (11, 20),
        (12, 0),
        (13, 30),
    ]
    rows = [(day(n), store, count) for n, count in counts for store in (1, 2)]
    result = run(
        "transactions_change",
        store_transactions=rows,
        daily_sales=make_sales_rows({(1, 1): [-1]}),
    )
    expected_changes = {1: None, 2: 1.5, 9: 0.5, 10: None, 11: None, 12: 0, 13: None}
    assert to_sorted_tuples(result) == [
        (1, day(n), change) for n, change in expected_changes.items()
    ]


def test_product_groups_are_ranked_by_median_then_by_name(run):
    sales_by_unit = {
        (1, 1): [1, 3],
        (2, 1): [2, 2],
        (3, 1): [0, 1],
        (4, 1): [9, 9],
        (5, 1): [7],
    }
    products = [
        (1, "dairy", 9, 0),
        (2, "DAIRY", 10, 0),
        (3, "tea", None, 0),
        (5, "tea", 9, 0),
    ]
    result = run(
        "product_groups_by_median",
        daily_sales=make_sales_rows(sales_by_unit),
        products=products,
    )
    assert to_sorted_tuples(
        result, "group_kind", "position", "group_value", "n", "p50", "max_value"
    ) == [
        *(("class", 1, "10", 2, 2, 2), ("class", 2, "9", 2, 2, 3)),
        *(
            ("family", 1, "tea", 2, 0.5, 1),
            ("family", 2, "DAIRY", 2, 2, 2),
            ("family", 3, "dairy", 2, 2, 3),
        ),
    ]


def test_store_groups_aggregate_across_stores_and_skip_nulls(run):
    sales_by_unit = {(1, 1): [0, 4], (1, 2): [4, 8], (1, 3): [4, 4], (1, 9): [99, 99]}
    stores = [
        (1, None, "North", None, 2),
        (2, None, "North", None, None),
        (3, None, "East", None, 10),
    ]
    result = run(
        "store_groups_by_median",
        daily_sales=make_sales_rows(sales_by_unit),
        stores=stores,
    )
    assert to_sorted_tuples(
        result, "group_kind", "position", "group_value", "n", "p50"
    ) == [
        *(("cluster", 1, "2", 2, 2), ("cluster", 2, "10", 2, 4)),
        *(("state", 1, "East", 2, 4), ("state", 2, "North", 4, 4)),
    ]
    (north_stats,) = to_sorted_tuples(
        result.where("group_value = 'North'"), "mean", "std", "p10", "p90"
    )
    assert north_stats == pytest.approx((4, (32 / 3) ** 0.5, 1.2, 6.8))


def test_compare_models_reports_overall_and_monthly_metrics(run):
    january = 1
    february = 32
    march = 61
    next_january = 367
    history = [
        ("A", day(n), qty)
        for n, qty in {
            january: 4.0,
            next_january: 4.0,
            february: 2.0,
            march: None,
        }.items()
    ]
    forecast_log = make_forecast_log_rows(
        *(
            ("A", january, "m", 2.5),
            ("A", next_january, "m", 4.0),
            ("A", february, "m", -7.0),
            ("A", march, "m", 2.0),
        ),
        *(
            ("A", march, "m", nan),
            ("A", 2, "m", 9.0),
            ("unknown", march, "m", 9.0),
            ("A", march, "idle", 0.5),
        ),
    )
    assert to_sorted_tuples(
        run("compare_models", unit_history=history, forecast_log=forecast_log)
    ) == [
        ("idle", 1, None, 0, 0, None, 0),
        ("m", 4, 0.6, 0.625, 0.75, 0.625, 1),
    ]


def test_traces_include_all_rows_of_five_scorable_units_with_lowest_hashes(run):
    unknown_unit, non_finite_unit, *units = sorted(
        "ABCDEFGHI", key=lambda unit: hashlib.md5(f"42{unit}".encode()).digest()
    )
    history = [(unit, day(1), 3.0) for unit in (non_finite_unit, *units)] + [
        (units[-1], day(2), 1.0)
    ]
    forecast_log = make_forecast_log_rows(
        *((unit, 1, "m", 1.5) for unit in (unknown_unit, *units)),
        (non_finite_unit, 1, "m", inf),
        *[(units[0], 2, "m", 7.0)] * 2,
    )
    result = run("sample_unit_traces", unit_history=history, forecast_log=forecast_log)
    expected = [(unit, day(1), 3, 2) for unit in units[:5]] + [
        (units[0], day(2), 0, 7)
    ] * 2
    assert to_sorted_tuples(
        result, "unit_id", "date", "actual", "prediction"
    ) == sorted(expected)


def test_best_model_has_lowest_mean_error_with_ties_broken_by_name(run):
    history = [(unit, day(n), 5.0) for unit in "AB" for n in (1, 2)]
    forecast_log = make_forecast_log_rows(
        *(
            ("A", 1, "a", 4.0),
            ("A", 1, "Z", 5.0),
            ("A", 2, "Z", 7.0),
            ("A", 1, "B", 9.0),
        ),
        *(("B", 1, "a", 5.4), ("B", 1, "Z", None)),
    )
    assert to_sorted_tuples(
        run("best_model_per_unit", unit_history=history, forecast_log=forecast_log)
    ) == [("A", "Z", 2, 1, 3), ("B", "a", 1, 0, 1)]


def test_worst_units_are_ranked_by_error_then_by_id(run):
    history = [("a", day(1), 2.0), ("B", day(1), 0.0), ("C", day(1), 8.0)]
    forecast_log = make_forecast_log_rows(
        ("a", 1, "m", 6.0),
        ("B", 1, "m", 2.0),
        ("B", 1, "m", 2.0),
        ("C", 1, "m", 10.0),
        ("C", 1, "exact", 8.0),
    )
    assert to_sorted_tuples(
        run("worst_forecast_units", unit_history=history, forecast_log=forecast_log)
    ) == [
        ("exact", 1, "C", 0, None, 0),
        *(
            ("m", 1, "B", 4, 0.4, None),
            ("m", 2, "a", 4, 0.4, 2),
            ("m", 3, "C", 2, 0.2, 0.25),
        ),
    ]


def test_promotion_lift_compares_daily_store_totals(run):
    rows = [
        *(
            (1, 1, 1, 4.0, True),
            (1, 1, 1, 5.0, None),
            (2, 1, 1, 2.0, None),
            (1, 2, 1, 4.0, False),
            (2, 1, 1, -1.0, True),
        ),
        *((1, 1, 2, 3.0, True), (2, 1, 2, 0.0, False), (1, 1, 3, 1.0, None)),
    ]
    daily_sales = [(row_id, day(n), *rest) for row_id, (n, *rest) in enumerate(rows)]
    assert to_sorted_tuples(
        run(
            "promotion_lift_by_item",
            daily_sales=daily_sales,
            products=[(1, "tea ", 1, 0)],
        )
    ) == [
        *(
            (1, "tea ", 1, 2, 9, 3, 3),
            (2, None, 1, 1, 3, 0, None),
            (3, None, 0, 1, None, 1, None),
        )
    ]


def test_perishable_item_errors_are_weighted_25_percent_higher(run):
    no_sales = [None] * 6
    sales_by_unit = {
        (1, 1): [0, *[1] * 6, 4],
        (2, 1): [6, *no_sales, 5],
        (3, 1): [2],
        (1, 2): [3],
    }
    result = run(
        "perishable_weighted_error",
        daily_sales=make_sales_rows(sales_by_unit),
        products=[(1, None, 1, 1), (2, None, 1, None)],
    )
    assert to_sorted_tuples(result) == [(1, 3, 7 / 9, 0.8), (2, 1, None, None)]


def test_weekly_panel_starts_weeks_on_monday_and_excludes_empty_weeks(run):
    rows = [
        (1, 1, 2.0),
        (7, 1, 3.0),
        (7, 1, 3.0),
        (8, 1, -1.0),
        (15, 2, 0.0),
        (21, 2, 1.5),
        (22, 3, None),
    ]
    daily_sales = [
        (row_id, day(n), 1, item, qty, None)
        for row_id, (n, item, qty) in enumerate(rows)
    ]
    assert to_sorted_tuples(run("weekly_unit_panel", daily_sales=daily_sales)) == [
        *(("1_1", day(1), 8, 2), ("1_1", day(15), 0, 0)),
        *(("2_1", day(1), 0, 0), ("2_1", day(15), 1.5, 2)),
    ]
