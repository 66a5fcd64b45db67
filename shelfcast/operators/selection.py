"""Compute sales activity metrics per unit and select the units stable enough to model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import MeasuredTable
from shelfcast.operators.sales import UNIT, sales_series
from shelfcast.operators.series import observed_dates
from shelfcast.settings import StabilityThresholds
from shelfcast.sources.folders import checkpoint


def build_sale_bitmaps(sales: DataFrame) -> DataFrame:
    """Return one row per unit and 64-day block, with a ``sold_on`` bitmap of the days that have a row.

    Counting bits gives an exact distinct date count from a fixed-size aggregate that supports
    map-side partial aggregation. The bitmap is unaffected by duplicate or out-of-order rows.
    """
    row_bitmaps = sales.select(
        *UNIT,
        F.shiftright(F.unix_date("date"), 6).alias("block"),
        F.expr("shiftleft(1L, unix_date(date) & 63)").alias("sold_on"),
        F.col("date").alias("first_date"),
        F.col("date").alias("last_date"),
        F.col("unit_sales").alias("total_sales"),
    )
    return merged_blocks(row_bitmaps)


def merged_blocks(blocks: DataFrame) -> DataFrame:
    """Merge ``build_sale_bitmaps`` results from multiple batches into one row per unit and block."""
    return blocks.groupBy(*UNIT, "block").agg(
        F.bit_or("sold_on").alias("sold_on"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("total_sales").alias("total_sales"),
    )


def bitmap_dates(blocks: DataFrame) -> DataFrame:
    """Return the distinct dates set in any of the bitmaps."""
    merged = blocks.groupBy("block").agg(F.bit_or("sold_on").alias("sold_on"))
    return merged.select(F.explode(_decode_bitmap_dates()).alias("date"))


def activity_from_bitmaps(
    blocks: DataFrame, calendar: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate bitmaps to one row per unit with its total sales, sale date count and any ``extra_aggs``.

    Also adds the selection metrics: ``mean_gap`` (mean days between sale dates), ``presence`` (share of
    calendar dates with a sale) and ``recency_days`` (days from the last sale to the end of the calendar).
    """
    calendar_agg = F.struct(F.count("*").alias("dates"), F.max("date").alias("newest"))
    calendar_stats = calendar.agg(calendar_agg).scalar()
    unit_stats = blocks.groupBy(*UNIT).agg(
        F.sum(F.bit_count("sold_on")).alias("sale_dates"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("total_sales").alias("total_sales"),
        *extra_aggs,
    )
    return unit_stats.withColumns(
        {
            "mean_gap": F.try_divide(
                F.datediff("last_date", "first_date"), F.col("sale_dates") - 1
            ),
            "presence": F.col("sale_dates") / calendar_stats["dates"],
            "recency_days": F.datediff(calendar_stats["newest"], "last_date"),
        }
    )


def activity(sales: DataFrame) -> DataFrame:
    """Compute ``activity_from_bitmaps`` for a sales table, using its own dates as the calendar."""
    return activity_from_bitmaps(build_sale_bitmaps(sales), observed_dates(sales))


def unit_activity_with_regularity(sales: DataFrame) -> DataFrame:
    """Compute ``activity`` plus ``gap_variance``, the sample variance of the days between sale dates."""
    previous_date = F.lag("last_date").over(Window.partitionBy(*UNIT).orderBy("block"))
    gaps = F.zip_with(
        "dates",
        F.array_prepend("dates", F.col("before")),
        lambda a, b: F.datediff(a, b),
    )
    sum_of_squares = F.aggregate(
        F.array_compact(gaps), F.lit(0.0), lambda acc, gap: acc + F.pow(gap, 2)
    )
    blocks = (
        build_sale_bitmaps(sales)
        .withColumn("before", previous_date)
        .withColumn("dates", _decode_bitmap_dates())
    )
    activity_df = activity_from_bitmaps(
        blocks, observed_dates(sales), F.sum(sum_of_squares).alias("squares")
    )

    gap_count = F.col("sale_dates") - 1
    gap_sum = F.datediff("last_date", "first_date")
    variance = (F.col("squares") - F.pow(gap_sum, 2) / gap_count) / (gap_count - 1)
    return activity_df.withColumn("gap_variance", F.when(gap_count > 1, variance)).drop(
        "squares"
    )


def stability_conditions(
    thresholds: StabilityThresholds = StabilityThresholds(),
) -> dict[str, Column]:
    """Return the three predicates on ``activity`` rows and their conjunction, ``stable``. All are non-null."""
    is_frequent = F.coalesce(F.col("mean_gap") <= thresholds.max_mean_gap, F.lit(False))
    is_complete = F.col("presence") > thresholds.min_presence
    is_active = F.col("recency_days") < thresholds.idle_days
    return {
        "frequent": is_frequent,
        "complete": is_complete,
        "active": is_active,
        "stable": is_frequent & is_complete & is_active,
    }


def stable_units(
    activity_df: DataFrame, thresholds: StabilityThresholds = StabilityThresholds()
) -> DataFrame:
    """Return the item and store keys of the ``activity`` rows that meet all three stability conditions."""
    return activity_df.where(stability_conditions(thresholds)["stable"]).select(*UNIT)


def stable_sales(
    sales: DataFrame, thresholds: StabilityThresholds = StabilityThresholds()
) -> DataFrame:
    """Filter sales to the rows of stable units."""
    return MeasuredTable(stable_units(activity(sales), thresholds), UNIT).join(
        sales, "left_semi"
    )


def stable_sales_and_calendar(
    sales: DataFrame, thresholds: StabilityThresholds = StabilityThresholds()
) -> tuple[DataFrame, DataFrame]:
    """Return ``stable_sales`` and its calendar.

    Both the units and the dates are derived from the bitmaps, which saves two scans of the sales.
    """
    blocks = checkpoint(build_sale_bitmaps(sales))
    units = MeasuredTable(
        stable_units(activity_from_bitmaps(blocks, bitmap_dates(blocks)), thresholds),
        UNIT,
    )
    return units.join(sales, "left_semi"), bitmap_dates(units.join(blocks, "left_semi"))


def stable_series(
    sales: DataFrame,
    thresholds: StabilityThresholds = StabilityThresholds(),
    promotion: bool = False,
) -> DataFrame:
    """Build zero-filled series for the stable units, over the dates on which any of them has a row."""
    stable_df, calendar = stable_sales_and_calendar(sales, thresholds)
    return sales_series(stable_df, promotion, calendar)


def _decode_bitmap_dates() -> Column:
    """Decode a block's bitmap into an ascending array of dates."""
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit("sold_on", bit) == 1
    )
    return F.transform(
        set_bits, lambda bit: F.date_from_unix_date(F.col("block") * 64 + bit)
    )
