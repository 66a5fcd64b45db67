"""Operators on sales histories (unit, date, quantity), the input to training and forecasting.

Returns count as negative sales, and rows with the same unit and date are summed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import (
    finite_or_null,
    finite_sum,
    net_sum,
    zero_if_negligible,
)
from shelfcast.operators.days import aggregate_daily
from shelfcast.operators.series import last_dates, observed_dates, to_series
from shelfcast.settings import ColumnRoles


def drop_null_keys(history: DataFrame, roles: ColumnRoles = ColumnRoles()) -> DataFrame:
    """Drop rows with a null unit or date."""
    return history.where(F.col(roles.unit).isNotNull() & F.col(roles.date).isNotNull())


def history_dates(history: DataFrame, roles: ColumnRoles = ColumnRoles()) -> DataFrame:
    """Return the distinct dates of a history, including those of rows with a missing quantity."""
    return observed_dates(drop_null_keys(history, roles), roles.date)


def daily_history(history: DataFrame, roles: ColumnRoles = ColumnRoles()) -> DataFrame:
    """Aggregate net sales per observed unit and date, using 0 when no quantity is finite."""
    daily_df = aggregate_daily(
        drop_null_keys(history, roles),
        [roles.unit],
        {roles.value: finite_sum},
        roles.date,
    )
    return daily_df.withColumn(roles.value, zero_if_negligible(F.col(roles.value)))


def history_series(
    history: DataFrame,
    roles: ColumnRoles = ColumnRoles(),
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Build each unit's zero-filled net sales series over ``calendar`` (default: the history's dates)."""
    cleaned_df = drop_null_keys(history, roles).withColumn(
        roles.value, finite_or_null(roles.value)
    )
    calendar = history_dates(history, roles) if calendar is None else calendar
    return to_series(cleaned_df, [roles.unit], {roles.value: net_sum}, calendar)


def recent_series(
    history: DataFrame, num_dates: int, roles: ColumnRoles = ColumnRoles()
) -> DataFrame:
    """Build series over the last ``num_dates`` dates, including units with no sales in that period."""
    return history_series(
        history, roles, last_dates(history_dates(history, roles), num_dates)
    )


def newest_days(history: DataFrame, num_days: int) -> DataFrame:
    """Return one row per unit, with its latest ``num_days`` daily records in the ``days`` array."""
    sorted_days = F.sort_array(
        F.collect_list(F.struct("date", "unit_sales")), asc=False
    )
    return (
        daily_history(history)
        .groupBy("unit_id")
        .agg(F.slice(sorted_days, 1, num_days).alias("days"))
    )
