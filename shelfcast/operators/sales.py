"""Operators on raw sales rows (item, store, date, quantity and promotion flag)."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import week_start
from shelfcast.functions.values import to_indicator, unit_key
from shelfcast.operators.days import aggregate_daily
from shelfcast.operators.joins import MeasuredTable, find_hot_keys, lookup_join
from shelfcast.operators.series import observed_dates, to_series

UNIT = ("item_nbr", "store_nbr")


def is_demand() -> Column:
    """Check for a finite, non-negative quantity. Returns and missing values do not measure demand."""
    quantity = F.col("unit_sales")
    return (quantity >= 0) & (quantity < math.inf)


def drop_returns(sales: DataFrame) -> DataFrame:
    """Drop returns and rows with a null or non-finite quantity."""
    return sales.where(is_demand())


def daily_unit_sales(sales: DataFrame, promotion: bool = False) -> DataFrame:
    """Aggregate sales per unit and date. With ``promotion``, also flag days with any row on promotion."""
    measures = (
        {"unit_sales": F.sum, "onpromotion": F.max}
        if promotion
        else {"unit_sales": F.sum}
    )
    df = (
        sales.withColumn("onpromotion", to_indicator("onpromotion"))
        if promotion
        else sales
    )
    return aggregate_daily(df, UNIT, measures)


def sales_series(
    sales: DataFrame, promotion: bool = False, calendar: DataFrame | None = None
) -> DataFrame:
    """Build each unit's zero-filled series over all dates in ``sales``.

    If those dates are already known, pass them as ``calendar`` to avoid an extra scan.
    """
    measures = (
        {"unit_sales": F.sum, "onpromotion": F.max}
        if promotion
        else {"unit_sales": F.sum}
    )
    df = (
        sales.withColumn("onpromotion", to_indicator("onpromotion"))
        if promotion
        else sales
    )
    series = to_series(
        df, UNIT, measures, observed_dates(sales) if calendar is None else calendar
    )
    return series.select(unit_key().alias("unit_id"), "*")


def weekly_series(sales: DataFrame) -> DataFrame:
    """Build each unit's zero-filled weekly series of total sales and distinct sale date counts."""
    weekday_bit = F.expr("shiftleft(1, weekday(date))")
    df = sales.withColumns(
        {"week_start": week_start("date"), "sale_dates": weekday_bit}
    )
    measures = {
        "unit_sales": F.sum,
        "sale_dates": lambda bits: F.bit_count(F.bit_or(bits)),
    }
    series = to_series(df, UNIT, measures, observed_dates(df, "week_start"))
    return series.select(unit_key().alias("unit_id"), "*")


def with_sale_gaps(sales: DataFrame) -> DataFrame:
    """Add ``previous_sell``, the date of the unit's previous row by date and ``id``, and ``date_delta``.

    Most units use a window function. That would send all rows of a hot unit to one task, so hot
    units use an aggregate and a join instead, which distributes their rows across tasks.
    """
    hot_units = find_hot_keys(sales, UNIT)
    unit_window = Window.partitionBy(*UNIT).orderBy("date", "id")
    non_hot_sales = lookup_join(sales, hot_units, UNIT, "left_anti")
    df = non_hot_sales.withColumn("previous_sell", F.lag("date").over(unit_window))
    if not hot_units.isEmpty():
        df = df.unionByName(
            _with_previous_sale_date(lookup_join(sales, hot_units, UNIT, "left_semi"))
        )
    return df.withColumn("date_delta", F.datediff("date", "previous_sell"))


def _with_previous_sale_date(sales: DataFrame) -> DataFrame:
    """Add ``previous_sell`` for hot units. Only a day's first row needs an earlier date, joined on its unique ``id``."""
    unit_window = Window.partitionBy(*UNIT).orderBy("date")
    first_row_per_day = (
        sales.groupBy(*UNIT, "date")
        .agg(F.min("id").alias("id"))
        .select(
            "id",
            F.struct(F.lag("date").over(unit_window).alias("date")).alias("_previous"),
        )
    )
    previous_date = F.when(F.col("_previous").isNull(), F.col("date")).otherwise(
        F.col("_previous.date")
    )
    joined_df = MeasuredTable(first_row_per_day, ["id"]).join(sales)
    return joined_df.withColumn("previous_sell", previous_date).drop("_previous")
