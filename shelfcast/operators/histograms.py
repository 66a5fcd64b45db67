"""Equal-width histograms. The last bin includes its upper edge, and a constant column yields one bin."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import ZERO_TOLERANCE
from shelfcast.operators.distribution import describe_by_group
from shelfcast.operators.joins import lookup_join
from shelfcast.settings import require

BINS = 50


def date_histogram(df: DataFrame, bins: int = BINS) -> DataFrame:
    """Return the row count and the first and last observed date for each non-empty date bin."""
    require(bins >= 1, "a histogram has at least one bin")
    daily_counts = df.groupBy("date").agg(F.count("*").alias("n"))
    counts_with_range = daily_counts.agg(
        F.min("date").alias("earliest"),
        F.datediff(F.max("date"), F.min("date")).alias("span"),
        F.collect_list(F.struct("date", "n")).alias("days"),
    ).select("earliest", "span", F.inline("days"))
    bin_index = F.expr(f"{bins}L * datediff(date, earliest) div greatest(span, 1)")
    return counts_with_range.groupBy(
        F.least(bin_index, F.lit(bins - 1)).cast("int").alias("bin")
    ).agg(
        F.sum("n").alias("n"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def trim_tails(
    df: DataFrame,
    key: str,
    value: str,
    groups_to_trim: Collection[str],
    percent: int = 95,
) -> DataFrame:
    """For each group in ``groups_to_trim``, keep only values strictly below the group's percentile."""
    cutoff_col = f"p{percent}"
    cutoffs = describe_by_group(
        df.where(F.col(key).isin(*groups_to_trim)), [key], value, [percent]
    )
    return (
        lookup_join(df, cutoffs.select(key, cutoff_col), [key])
        .where(F.col(cutoff_col).isNull() | (F.col(value) < F.col(cutoff_col)))
        .drop(cutoff_col)
    )


def histogram(df: DataFrame, key: str, value: str, bins: int = BINS) -> DataFrame:
    """Return ``bin_start``, count ``n`` and ``share`` for each non-empty bin of each group's value range."""
    require(bins >= 1, "a histogram has at least one bin")
    df = df.where(F.col(value).isNotNull())
    ranges = df.groupBy(key).agg(
        F.min(value).alias("_low"), (F.max(value) - F.min(value)).alias("_width")
    )
    low, width = F.col("_low"), F.col("_width")
    # The tolerance prevents floating-point error from moving a value on a bin edge into the bin below.
    bin_index = F.when(width == 0, 0).otherwise(
        F.floor(bins * (F.col(value) - low) / width + ZERO_TOLERANCE)
    )
    return (
        lookup_join(df, ranges, [key], "inner")
        .groupBy(
            key,
            low,
            width,
            F.least(bin_index, F.lit(bins - 1)).cast("int").alias("bin"),
        )
        .agg(F.count("*").alias("n"))
        .select(
            key,
            "bin",
            (low + F.col("bin") * width / bins).alias("bin_start"),
            "n",
            (F.col("n") / F.sum("n").over(Window.partitionBy(key))).alias("share"),
        )
    )
