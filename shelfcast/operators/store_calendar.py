"""Per-store calendar features from city, state and national days off, events and make-up workdays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.holidays import observed_holidays
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.series import date_array, spread

# Maps each day category to its source event types.
DAY_TYPES = {
    "days_off": ("Holiday", "Transfer", "Additional", "Bridge"),
    "events": ("Event",),
    "make_up_days": ("Work Day",),
}
MID_MONTH_PAYDAY = 15


def store_calendar(
    stores: DataFrame, calendar: DataFrame, events: DataFrame, country: str
) -> DataFrame:
    """Return one row per store and date, with day type flags and the distances to the next and previous day off.

    Distances include days off outside the calendar and are null if there is no such day off. Events are
    aggregated into date sets per locale and joined once per store, before the calendar dates are exploded.
    """
    dates_by_category = (
        F.collect_set(F.when(F.col("type").isin(*event_types), F.col("date"))).alias(
            category
        )
        for category, event_types in DAY_TYPES.items()
    )
    observed_events = observed_holidays(events).dropna(subset=["locale_name"])
    locale_dates = observed_events.groupBy("locale_name").agg(
        F.struct(*dates_by_category).alias("dates")
    )
    national_dates = (
        locale_dates.where(F.col("locale_name") == country).select("dates").scalar()
    )
    df = stores.withColumn("in_country", national_dates)
    for level in ("city", "state"):
        df = lookup_join(df, locale_dates.toDF(level, f"in_{level}"), [level])

    def combine_locale_dates(category: str) -> Column:
        dates_by_level = F.array(
            f"in_city.{category}", f"in_state.{category}", f"in_country.{category}"
        )
        return F.flatten(F.array_compact(dates_by_level)).alias(category)

    df = spread(
        df.select("store_nbr", *map(combine_locale_dates, DAY_TYPES)), ["store_nbr"]
    )
    df = df.withColumn("date", date_array(calendar)).withColumn(
        "date", F.explode("date")
    )
    date = F.col("date")
    is_day_off, is_event, is_make_up_day = (
        F.array_contains(category, date) for category in DAY_TYPES
    )
    next_day_off = F.array_min(F.filter("days_off", lambda day: day >= date))
    previous_day_off = F.array_max(F.filter("days_off", lambda day: day <= date))
    return df.select(
        *(
            "store_nbr",
            "date",
            is_day_off.alias("is_day_off"),
            is_event.alias("is_event"),
        ),
        (~is_day_off & ((F.weekday(date) < 5) | is_make_up_day)).alias("is_workday"),
        F.datediff(next_day_off, date).alias("days_to_day_off"),
        F.datediff(date, previous_day_off).alias("days_since_day_off"),
        days_since_payday(date).alias("days_since_payday"),
    )


def days_since_payday(date: Column) -> Column:
    """Return the days since the most recent payday. Wages are paid on the 15th and the last day of each month."""
    day = F.dayofmonth(date)
    payday = F.when(date == F.last_day(date), day).when(
        day >= MID_MONTH_PAYDAY, MID_MONTH_PAYDAY
    )
    return day - payday.otherwise(0)
