"""Weekly forecasts for slow-moving units: active and established, but too intermittent for the daily models."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import unit_key
from shelfcast.operators.joins import MeasuredTable, join_by_date
from shelfcast.operators.sales import UNIT
from shelfcast.operators.selection import (
    activity_from_bitmaps,
    bitmap_dates,
    build_sale_bitmaps,
    stability_conditions,
)
from shelfcast.operators.series import Span, with_date_position, to_panel, to_series
from shelfcast.settings import FoldSettings, StabilityThresholds, require
from shelfcast.sources.folders import checkpoint


@dataclass(frozen=True)
class SlowUnitSettings:
    """The forecast is an exponentially weighted mean of the previous ``weeks`` weeks, with factor ``decay``."""

    limits: StabilityThresholds = StabilityThresholds()
    first_week: dt.date = FoldSettings.test_start
    weeks: int = 52
    decay: float = 0.9

    def __post_init__(self) -> None:
        require(
            self.weeks >= 1 and 0 < self.decay <= 1,
            "smooth over one or more weeks, with a decay of up to 1",
        )


def find_slow_units(
    bitmaps: DataFrame, calendar: DataFrame, thresholds: StabilityThresholds
) -> DataFrame:
    """Return the active units that fail the presence check despite being listed early enough to pass it."""
    num_dates = calendar.agg(F.count("*")).scalar()
    early_dates = with_date_position(calendar).where(
        (num_dates - F.col("position")) / num_dates > thresholds.min_presence
    )
    conditions = stability_conditions(thresholds)
    units = activity_from_bitmaps(bitmaps, calendar).where(
        conditions["active"] & ~conditions["complete"]
    )
    return join_by_date(
        units.withColumnRenamed("first_date", "date"), early_dates, "left_semi"
    ).select(*UNIT)


def weekly_forecasts(
    sales: DataFrame, settings: SlowUnitSettings = SlowUnitSettings()
) -> DataFrame:
    """Return each slow unit's ``prediction`` and ``actual`` for next week and the weeks from ``first_week``.

    Next week starts the day after the latest date and has a null ``actual``. Weeks with no sales for any
    unit are skipped. A prediction uses only earlier weeks, and is 0 if there are none.
    """
    bitmaps = checkpoint(build_sale_bitmaps(sales))
    calendar = checkpoint(bitmap_dates(bitmaps))
    next_week_start = F.lit(calendar.agg(F.max("date")).first()[0]).cast("date") + 1
    week_start = F.date_sub(
        "date", F.pmod(F.datediff("date", next_week_start), F.lit(7))
    ).alias("week_start")
    weeks = calendar.select(
        F.explode(F.array(week_start, next_week_start)).alias("week_start")
    ).distinct()
    slow_unit_sales = MeasuredTable(
        find_slow_units(bitmaps, calendar, settings.limits), UNIT
    ).join(sales, "left_semi")
    series = to_series(
        slow_unit_sales.select(*UNIT, week_start, "unit_sales"),
        UNIT,
        {"unit_sales": F.sum},
        weeks,
    )

    def decayed_sum(values: Column) -> Column:
        return F.aggregate(
            F.reverse(values), F.lit(0.0), lambda acc, x: acc * settings.decay + x
        )

    lookback = Span(1, settings.weeks)
    ewma = F.try_divide(
        decayed_sum(F.col(lookback.name)),
        decayed_sum(F.array_repeat(F.lit(1), F.size(lookback.name))),
    )
    is_past = F.col("week_start") < next_week_start
    return (
        to_panel(series, [lookback])
        .where((F.col("week_start") >= settings.first_week) | ~is_past)
        .select(
            unit_key().alias("unit_id"),
            "week_start",
            F.when(is_past, F.col("unit_sales")).alias("actual"),
            F.coalesce(ewma, F.lit(0.0)).alias("prediction"),
        )
    )
