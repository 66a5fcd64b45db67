"""Incrementally refresh a feature table by recomputing only the rows that an update makes stale.

A row can become stale in two ways. A restated day invalidates the rows of the same unit that depend
on it. And because offsets count rows, adding or removing a calendar date shifts the dependencies of
the surrounding rows for every unit. Both cases are determined from the calendar alone.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import net_sum
from shelfcast.operators.features import Features, evaluate
from shelfcast.operators.joins import join_by_date, lookup_join
from shelfcast.operators.series import (
    date_array,
    calendar_to_series,
    observed_dates,
    observed_months,
    spread,
    to_panel,
    to_series,
)
from shelfcast.sources.folders import checkpoint


def with_presence_flags(counts: DataFrame, restated: DataFrame, key: str) -> DataFrame:
    """Flag whether each unit or date was present before (``was_listed``) and after (``is_listed``) a restatement.

    The ``days`` column holds the current number of daily records in ``counts`` and its delta in ``restated``.
    """
    deltas = restated.groupBy(key).agg(F.sum("days").alias("gained"))
    return counts.join(deltas, key, "left").select(
        key,
        (F.col("days") > F.coalesce("gained", F.lit(0))).alias("was_listed"),
        (F.col("days") > 0).alias("is_listed"),
        F.col("gained").isNotNull().alias("is_restated"),
    )


def feature_changes(
    read_months: Callable[[list[int]], DataFrame],
    restated: DataFrame,
    units: DataFrame,
    dates: DataFrame,
    features: Features,
) -> DataFrame:
    """Return the upserts and deletes that make a stored feature table match a full rebuild, without reading it.

    ``restated`` lists every unit and date changed since the table was built. ``units`` and ``dates`` come from
    ``with_presence_flags``. ``read_months`` returns the history with one row per unit and date, and is called
    only for months that stale rows depend on. A null ``unit_sales`` is a tombstone marking a deleted key.
    """
    dates = checkpoint(dates)
    old_dates, new_dates = (
        dates.where(flag_col).select("date") for flag_col in ("was_listed", "is_listed")
    )
    dependencies = checkpoint(_date_dependencies(new_dates, features))
    shifted_dates = dependencies.join(
        _date_dependencies(old_dates, features), ["date", "reads"], "left_anti"
    )
    if dates.where(F.col("was_listed") != F.col("is_listed")).isEmpty():
        units = units.where("is_restated")
    units = checkpoint(units)
    shifted_dates = checkpoint(shifted_dates.select("date"))
    upserts = _recompute_stale_rows(
        read_months,
        restated,
        units.where("is_listed"),
        dependencies,
        shifted_dates,
        features,
    )

    old_date_array = date_array(old_dates)
    new_date_array = date_array(new_dates)
    removed_dates = F.when(
        F.col("is_listed"), F.array_except(old_date_array, new_date_array)
    ).otherwise(old_date_array)
    tombstones = to_panel(
        units.where("was_listed").select("unit_id", removed_dates.alias("date"))
    )
    upserts = upserts.select("unit_id", "date", "unit_sales", *features.columns)
    return upserts.unionByName(tombstones, allowMissingColumns=True)


def _recompute_stale_rows(
    read_months: Callable[[list[int]], DataFrame],
    restated: DataFrame,
    units: DataFrame,
    dependencies: DataFrame,
    shifted_dates: DataFrame,
    features: Features,
) -> DataFrame:
    """Recompute features for new units, for ``shifted_dates``, and for rows that depend on a restated day.

    Only the history for dates that stale rows depend on is aggregated and shuffled.
    """
    dependency_pairs = dependencies.select(
        F.col("date").alias("reader"),
        F.explode(F.array_distinct(F.flatten("reads"))).alias("date"),
    )
    affected_dates = join_by_date(
        dependency_pairs, observed_dates(restated), "left_semi"
    ).select("reader")
    input_dates = checkpoint(
        observed_dates(
            dependency_pairs.join(
                affected_dates.union(shifted_dates), "reader", "left_semi"
            )
        )
    )
    history = read_months(observed_months(input_dates)).select(
        "unit_id", "date", "unit_sales"
    )
    restated_days = spread(restated.select("unit_id", "date").distinct(), ["unit_id"])
    stale_flags = join_by_date(restated_days, dependency_pairs, "inner").select(
        "unit_id", F.col("reader").alias("date"), F.lit(1).alias("restated")
    )
    input_df = (
        lookup_join(
            join_by_date(history, input_dates, "left_semi"),
            units.select("unit_id"),
            ["unit_id"],
            "left_semi",
        )
        .unionByName(stale_flags, allowMissingColumns=True)
        .unionByName(units.select("unit_id"), allowMissingColumns=True)
    )
    measures = {"unit_sales": net_sum, "restated": F.max}
    series = to_series(input_df, ["unit_id"], measures, dependencies.select("date"))
    panel = to_panel(series.hint("merge").join(units, "unit_id"), features.spans)
    is_stale = (F.col("restated") == 1) | ~F.col("was_listed") | F.col("shifted")
    return evaluate(
        join_by_date(panel, shifted_dates.withColumn("shifted", F.lit(True))).where(
            is_stale
        ),
        features,
    )


def _date_dependencies(calendar: DataFrame, features: Features) -> DataFrame:
    """Return each date with ``reads``, the dates its row depends on, grouped by span."""
    dependency_dates = F.array(
        F.array("date"), *(span.name for span in sorted(features.spans))
    )
    return to_panel(calendar_to_series(calendar), features.spans, "date").select(
        "date", dependency_dates.alias("reads")
    )
