import datetime as dt

import pytest

from shelfcast.operators import joins
from shelfcast.operators.sales import with_sale_gaps
from shelfcast.operators.selection import (
    activity,
    bitmap_dates,
    build_sale_bitmaps,
    stability_conditions,
)
from shelfcast.plans.inputs import read_demand
from shelfcast.plans.selection import select_stable_sales
from shelfcast.settings import FoldSettings, StabilityThresholds
from tests.support import assert_same_rows, day, to_sorted_tuples, write_tables


def make_sales_df(spark, dates_by_item):
    rows = [
        (item, 1, date, 1.0) for item, dates in dates_by_item.items() for date in dates
    ]
    return spark.createDataFrame(
        rows, "item_nbr BIGINT, store_nbr BIGINT, date DATE, unit_sales DOUBLE"
    )


def test_stability_conditions_at_threshold_boundaries(spark):
    days_by_item = {
        1: range(100),
        2: range(1, 100, 2),
        3: [95, 97, 99, 92],
        4: range(10, 100),
        5: range(9, 100),
        6: range(9),
        7: range(10),
        8: [99, 99],
    }
    activity_df = activity(
        make_sales_df(
            spark, {item: map(day, offsets) for item, offsets in days_by_item.items()}
        )
    )
    flagged_rows = activity_df.withColumns(stability_conditions()).collect()
    passing_items = {
        flag: {row.item_nbr for row in flagged_rows if row[flag]}
        for flag in stability_conditions()
    }
    assert passing_items == {
        "frequent": {1, 2, 4, 5, 6, 7},
        "complete": {1, 5},
        "active": {1, 2, 3, 4, 5, 7, 8},
        "stable": {1, 5},
    }


def test_sale_bitmaps_round_trip_dates_before_and_after_epoch(spark):
    dates = [
        dt.date(1970, 1, 1) + dt.timedelta(n) for n in (-65, -64, -1, 0, 63, 64, 20000)
    ]
    assert to_sorted_tuples(
        bitmap_dates(build_sale_bitmaps(make_sales_df(spark, {1: dates, 2: dates[:3]})))
    ) == [*zip(dates)]


@pytest.mark.parametrize("hot_rows", [0, 600])
def test_sale_gaps_do_not_depend_on_hot_key_threshold(
    spark, awkward_dir, monkeypatch, hot_rows
):
    sales_df = read_demand(spark, awkward_dir)
    expected_df = with_sale_gaps(sales_df)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_rows)
    assert_same_rows(with_sale_gaps(sales_df), expected_df)


def test_rerun_with_new_thresholds_overwrites_stored_selection(spark, tmp_path):
    rows = [(n, day(n), 1, 1, 1.0, None) for n in range(10)]
    rows += [(10 + n, day(n), 1, 2, 1.0, None) for n in range(0, 10, 3)]
    data_dir = write_tables(tmp_path / "in", daily_sales=rows)
    output_dir = tmp_path / "out"

    lenient_thresholds = StabilityThresholds(
        max_mean_gap=3, min_presence=0.3, idle_days=1
    )
    assert (
        select_stable_sales(spark, data_dir, output_dir, lenient_thresholds).count()
        == 14
    )
    (output_dir / "notes.txt").write_text("not the job's file")
    select_stable_sales(spark, data_dir, output_dir)

    assert spark.read.parquet(str(output_dir / "selected_sales.parquet")).count() == 10
    assert (output_dir / "notes.txt").exists()


@pytest.mark.parametrize(
    ("settings", "values"),
    [
        (StabilityThresholds, {"min_presence": 90}),
        (FoldSettings, {"fold_dates": 0}),
        (FoldSettings, {"gap_days": 182}),
    ],
)
def test_rejects_invalid_settings(settings, values):
    with pytest.raises(ValueError):
        settings(**values)
