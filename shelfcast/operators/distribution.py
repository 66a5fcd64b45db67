"""Exact summary statistics for groups of any size.

Spark's built-in exact percentile holds all distinct values of a group in one task's memory. This
module computes value counts first. If every group has few distinct values, they are ranked directly.
Otherwise the values are binned, cumulative counts identify the bins that contain a target rank, and
only those bins are subdivided. No task then ranks more than a few million bins or values per group,
regardless of the data distribution.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import as_column
from shelfcast.operators.joins import MeasuredTable
from shelfcast.operators.ranking import DIRECT_RANKING_LIMIT
from shelfcast.settings import require
from shelfcast.sources.folders import checkpoint

DECILES = (10, 20, 30, 40, 50, 60, 70, 80, 90)
QUARTILES = (25, 50, 75)
MEDIAN = (50,)

# Bins per doubling of magnitude, for each pass. All doubles fit in about 2**21 coarse bins, each
# coarse bin splits into 2**21 fine bins, and each fine bin holds about 2**22 doubles.
BINS_PER_OCTAVE = (2**9, 2**30)


def describe_by_group(
    df: DataFrame,
    keys: Sequence[str],
    value_col: Column | str,
    percents: Sequence[int] = DECILES,
    sum_cols: Mapping[str, Column] | None = None,
    direct_limit: int = DIRECT_RANKING_LIMIT,
) -> DataFrame:
    """Return ``n``, ``mean``, sample ``std``, ``min_value``, percentiles and ``max_value`` per group.

    Percentiles are exact, linearly interpolated and named like ``p50``. Rows with a null or NaN value
    are excluded. ``sum_cols`` names additional columns to sum over the same rows in the same pass.
    Without keys the result always has one row, with ``n`` of 0 if there are no values.

    The input is scanned once, eagerly; the result is checkpointed and no longer depends on it.
    """
    require(
        all(0 <= percent <= 100 for percent in percents),
        "percents lie between 0 and 100",
    )
    sum_cols = sum_cols or {}
    counts_df = checkpoint(_value_counts(df, keys, value_col, sum_cols))
    agg_exprs = _moments() + [F.sum(name).alias(name) for name in sum_cols]
    percentile_exprs = [_percentile(percent) for percent in percents]

    if (
        counts_df.groupBy("_group")
        .count()
        .where(F.col("count") > direct_limit)
        .isEmpty()
    ):
        group_window = Window.partitionBy("_group")
        group_size = F.sum("_weight").over(group_window)
        values_df = counts_df.withColumns(
            {
                "_n": group_size,
                "_mean": _weighted_sum().over(group_window) / group_size,
                "_before": F.lit(0),
            }
        )
        group_cols = ["_group"] if keys else []
        summary_df = (
            _with_rank_offsets(values_df, "_value")
            .groupBy(group_cols)
            .agg(*agg_exprs, *percentile_exprs)
        )
    else:
        group_size = F.sum("_weight")
        group_stats = counts_df.groupBy("_group").agg(
            group_size.alias("_n"), (_weighted_sum() / group_size).alias("_mean")
        )
        values_df = MeasuredTable(group_stats, ["_group"]).join(counts_df, "inner")
        percentiles_df = (
            _values_near_ranks(values_df, percents)
            .groupBy("_group")
            .agg(*percentile_exprs)
        )
        summary_df = (
            values_df.groupBy("_group").agg(*agg_exprs).join(percentiles_df, "_group")
        )

    return summary_df.select(
        *(F.col("_group")[key].alias(key) for key in keys),
        *("n", "mean", "std", "min_value"),
        *(f"p{percent}" for percent in percents),
        *("max_value", *sum_cols),
    )


def _value_counts(
    df: DataFrame,
    keys: Sequence[str],
    value_col: Column | str,
    sum_cols: Mapping[str, Column],
) -> DataFrame:
    """Return one row per group and distinct value, with its row count as ``_weight``."""
    sum_exprs = [F.sum(column).alias(name) for name, column in sum_cols.items()]
    group_key = F.struct(*keys) if keys else F.lit(0)
    return (
        df.groupBy(*keys, as_column(value_col).cast("double").alias("_value"))
        .agg(F.count("*").alias("_weight"), *sum_exprs)
        .where(F.col("_value").isNotNull() & ~F.isnan("_value"))
        .select(group_key.alias("_group"), "_value", "_weight", *sum_cols)
    )


def _weighted_sum() -> Column:
    return F.sum(F.col("_value") * F.col("_weight"))


def _moments() -> list[Column]:
    group_size = F.sum("_weight")
    raw_sum_squares = F.sum(
        F.col("_weight") * F.pow(F.col("_value") - F.col("_mean"), 2)
    )
    sum_squares = F.when(F.min("_value") == F.max("_value"), 0.0).otherwise(
        raw_sum_squares
    )
    return [
        F.coalesce(group_size, F.lit(0)).alias("n"),
        F.max("_mean").alias("mean"),
        F.sqrt(F.try_divide(sum_squares, group_size - 1)).alias("std"),
        F.min("_value").alias("min_value"),
        F.max("_value").alias("max_value"),
    ]


def _with_rank_offsets(df: DataFrame, order_col: str) -> DataFrame:
    """Update ``_before`` from the parent bin's rank offset to the offset of each sub-bin or value.

    The offset is the number of preceding rows. It is unique per bin within a group, so it also serves
    as the window partition key.
    """
    running_window = (
        Window.partitionBy("_group", "_before")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset_in_bin = F.sum("_weight").over(running_window) - F.col("_weight")
    return df.withColumn("_before", F.col("_before") + offset_in_bin)


def _values_near_ranks(values_df: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Return the values, with rank offsets, in the finest bins needed for the requested percentiles."""
    covers_any_percentile = reduce(
        or_, (_covers_percentile(percent) for percent in percents)
    )
    values_df = values_df.select(
        "_group", "_n", "_value", "_weight", F.lit(0).alias("_before")
    )
    for resolution in BINS_PER_OCTAVE:
        values_df = values_df.withColumn(
            "_cell", F.floor(_signed_log(F.col("_value")) * resolution)
        )
        bins = values_df.groupBy("_group", "_n", "_before", "_cell").agg(
            F.sum("_weight").alias("_weight")
        )
        target_bins = (
            _with_rank_offsets(bins, "_cell")
            .where(covers_any_percentile)
            .select("_group", "_cell", "_before")
        )
        values_df = MeasuredTable(target_bins, ["_group", "_cell"]).join(
            values_df.drop("_before"), "inner"
        )
    return _with_rank_offsets(values_df, "_value")


def _signed_log(value: Column) -> Column:
    """Map doubles, whose exponents lie within +/-1074, to a finite, order-preserving log scale."""
    magnitude = F.least(F.log2(F.abs(value)), F.lit(1100.0)) + 1100
    return F.signum(value) * magnitude


def _covers_percentile(percent: int) -> Column:
    """Check whether a ranked bin or value contains either of the two rows adjacent to the percentile.

    The percentile lies at rank ``percent * (n - 1) / 100``. Integer arithmetic prevents rounding
    errors from shifting a rank that falls exactly on a row to the adjacent row.
    """
    scaled_rank = f"{percent} * (_n - 1)"
    return F.expr(
        f"100 * (_before - 1) < {scaled_rank} AND {scaled_rank} < 100 * (_before + _weight)"
    )


def _percentile(percent: int) -> Column:
    adjacent_value = F.when(_covers_percentile(percent), F.col("_value"))
    lower = F.min(adjacent_value)
    upper = F.max(adjacent_value)
    fraction = F.expr(f"{percent} * (max(_n) - 1) % 100 / 100")
    interpolated = F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * fraction
    )
    return interpolated.alias(f"p{percent}")


def sketch_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    accuracy: int = 1000,
) -> DataFrame:
    """Return exact ``n``, min and max per group, with approximate percentiles from a mergeable sketch.

    The relative rank error is at most about ``1 / accuracy``. This needs a single shuffle, of
    sketches rather than raw values.
    """
    fractions = [percent / 100 for percent in percents]
    summary_df = df.groupBy(*keys).agg(
        F.count(value_col).alias("n"),
        F.min(value_col).alias("min_value"),
        F.percentile_approx(value_col, fractions, accuracy).alias("_percentiles"),
        F.max(value_col).alias("max_value"),
    )
    percentile_cols = (
        F.col("_percentiles")[i].alias(f"p{percent}")
        for i, percent in enumerate(percents)
    )
    return summary_df.select(*keys, "n", "min_value", *percentile_cols, "max_value")
