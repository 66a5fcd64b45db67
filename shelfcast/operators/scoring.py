"""Join logged forecasts to actual sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import year_month
from shelfcast.functions.errors import clean_forecast, percentage_error
from shelfcast.functions.values import is_finite
from shelfcast.operators.accuracy import draw_units
from shelfcast.operators.history import (
    daily_history,
    history_dates,
    history_series,
    drop_null_keys,
)
from shelfcast.operators.joins import MeasuredTable, join_by_date, lookup_join
from shelfcast.operators.series import (
    with_date_position,
    observed_dates,
    observed_months,
)
from shelfcast.sources.folders import checkpoint
from shelfcast.sources.tables import write_table


def raw_pairs(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Return the finite forecasts whose unit and date each appear in the history, with their ``actual``.

    The actual is the unit's net sales on that date, or 0 if it has no row. Closed days, future dates
    and unknown units have no actual, so they are dropped rather than treated as zero sales. Actuals
    are looked up by array index in the unit's series, which covers only the forecast dates.
    """
    calendar = checkpoint(
        join_by_date(observed_dates(forecasts), history_dates(history), "inner")
    )
    series = MeasuredTable(
        history_series(history, calendar=calendar).drop("date"), ["unit_id"]
    )
    indexed_forecasts = join_by_date(
        forecasts.where(is_finite("prediction")), with_date_position(calendar), "inner"
    )
    actual = F.col("unit_sales")[F.col("position")]
    return series.join(indexed_forecasts, "inner").select(
        *forecasts.columns, actual.alias("actual")
    )


def cleaned_pairs(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Return ``raw_pairs`` with a cleaned ``prediction``, the logged ``raw_prediction`` and the ``ape``."""
    return _clean_pairs(raw_pairs(forecasts, history))


def sampled_pairs(
    forecasts: DataFrame, history: DataFrame, num_units: int, seed: int
) -> DataFrame:
    """Return ``cleaned_pairs`` for a sample of units. Sampling comes first so only those units are joined."""
    scorable = _filter_to_calendar(forecasts, checkpoint(history_dates(history)))
    forecast_units, history_units = (
        df.select("unit_id").distinct() for df in (scorable, drop_null_keys(history))
    )
    sampled_units = F.broadcast(
        checkpoint(
            draw_units(forecast_units.join(history_units, "unit_id"), num_units, seed)
        )
    )
    daily_actuals = daily_history(history.join(sampled_units, "unit_id", "left_semi"))
    return _clean_pairs(
        _with_actuals(
            scorable.join(sampled_units, "unit_id", "left_semi"), daily_actuals
        )
    )


class StoredActuals:
    """Daily actuals materialized once in ``work_dir`` for scoring many small batches of forecasts."""

    def __init__(self, history: DataFrame, work_dir: str) -> None:
        daily_actuals = daily_history(history).withColumn("month", year_month("date"))
        self._days = write_table(daily_actuals, work_dir, "days", "month")
        self._units = write_table(
            self._days.select("unit_id").distinct(), work_dir, "units"
        )
        self._calendar = write_table(observed_dates(self._days), work_dir, "calendar")

    def pairs(self, forecasts: DataFrame) -> DataFrame:
        """Return ``cleaned_pairs`` for the forecasts, reading only the month partitions they cover."""
        daily_actuals = self._days.where(
            F.col("month").isin(observed_months(forecasts))
        ).drop("month")
        scorable = lookup_join(
            _filter_to_calendar(forecasts, self._calendar),
            self._units,
            ["unit_id"],
            "left_semi",
        )
        return _clean_pairs(_with_actuals(scorable, daily_actuals))


def _filter_to_calendar(forecasts: DataFrame, calendar: DataFrame) -> DataFrame:
    return join_by_date(forecasts.where(is_finite("prediction")), calendar, "left_semi")


def _with_actuals(forecasts: DataFrame, daily_actuals: DataFrame) -> DataFrame:
    actual = F.coalesce("unit_sales", F.lit(0.0)).alias("actual")
    return lookup_join(forecasts, daily_actuals, ["unit_id", "date"]).select(
        *forecasts.columns, actual
    )


def _clean_pairs(pairs: DataFrame) -> DataFrame:
    return (
        pairs.withColumnRenamed("prediction", "raw_prediction")
        .withColumn("prediction", clean_forecast("raw_prediction"))
        .withColumn("ape", percentage_error())
    )
