"""Rules that reduce several rows of a key to one, whatever order they arrived in."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import finite_or_null, is_finite

DAY_KEY = ("unit_id", "date")
FORECAST_KEY = ("unit_id", "date", "model")
UPDATE_ORDER = ("posted_at", "update_id")
FORECAST_ORDER = ("run_date",)


def keep_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Per key, the row that sorts last by ``order``, nulls first.

    As an aggregate this thins out copies before the shuffle.
    """
    rest = [name for name in rows.columns if name not in (*keys, *order)]
    greatest = rows.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_row"))
    return greatest.select(*keys, "_row.*").select(*rows.columns)


def find_rows_to_upsert(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The rows that ``keep_greatest`` prefers to the stored row of their key, with that row as ``replaced``.

    Both sides have one row per key. A row that is stored already beats nothing.
    """
    standing = F.struct(
        *order, *(name for name in rows.columns if name not in (*keys, *order))
    )
    rivals = rows.join(
        stored.select(*keys, standing.alias("replaced")), list(keys), "left"
    )
    return rivals.where(F.col("replaced").isNull() | (standing > F.col("replaced")))


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per unit and day, the update posted last, or with the higher id on a tie.

    A winner without a finite quantity withdraws the day. It is kept, with a null quantity, so that
    an older update that arrives later cannot bring the day back.
    """
    cleaned = updates.withColumn("unit_sales", finite_or_null("unit_sales"))
    return keep_latest_per_key(cleaned, DAY_KEY, UPDATE_ORDER)


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Per unit, day and model, the finite prediction of the latest run."""
    return keep_latest_per_key(
        forecasts.where(is_finite("prediction")), FORECAST_KEY, FORECAST_ORDER
    )


def sum_by_keys(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """The rule for running totals: per key, the sum of every other column."""

    def add_up(rows: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
        return rows.groupBy(*keys).agg(*sums)

    return add_up
