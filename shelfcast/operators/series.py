"""Series format: one row per unit, with each daily column stored as an array aligned to the calendar.

Sales are sparse, but lags and labels need a value for every date. Shuffling and sorting that dense
panel would dominate every job, so rows are first aggregated into blocks of dates and zero-filled only
after the last shuffle. Item and store attributes can then be joined once per unit, and a lag becomes
an array lookup.

Blocks have a fixed size and are partially aggregated before the shuffle. This limits skew: however many
raw rows a unit has, each upstream task emits at most one calendar's worth of values for it.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfcast.functions.dates import year_month
from shelfcast.operators.joins import join_by_date
from shelfcast.settings import ColumnRoles

Aggregate = Callable[[Column], Column]

DATES_PER_BLOCK = 16


def observed_dates(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Return a table's calendar: its distinct dates. Dates with no records are not included."""
    return df.select(date_col).distinct()


def observed_months(df: DataFrame) -> list[int]:
    """Collect the distinct ``year_month`` values for use in partition pruning."""
    return [month for (month,) in df.select(year_month("date")).distinct().collect()]


def last_dates(calendar: DataFrame, num_dates: int) -> DataFrame:
    """Return the latest ``num_dates`` dates of a calendar."""
    (date_col,) = calendar.columns
    return calendar.orderBy(F.desc(date_col)).limit(num_dates)


def calendar_to_series(calendar: DataFrame) -> DataFrame:
    """Collapse a calendar into a single row holding an ascending array of its dates."""
    (date_col,) = calendar.columns
    return calendar.agg(F.sort_array(F.collect_set(date_col)).alias(date_col))


def date_array(calendar: DataFrame) -> Column:
    """Return a calendar's ascending date array as a scalar subquery, usable in any other DataFrame."""
    return calendar_to_series(calendar).scalar()


def with_date_position(calendar: DataFrame) -> DataFrame:
    """Return each calendar date with its zero-based ``position``."""
    (date_col,) = calendar.columns
    return calendar_to_series(calendar).select(
        F.posexplode(date_col).alias("position", date_col)
    )


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key ahead of an explode.

    The partition count is explicit because adaptive query execution would otherwise coalesce
    partitions based on their size before the explode.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def to_series(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Aggregate],
    calendar: DataFrame,
) -> DataFrame:
    """Aggregate to one row per unit, with an array of calendar dates and an aligned array per measure.

    ``measures`` maps each column to the aggregate applied per unit and date, which must be unaffected
    by extra zeros. Nulls and dates without rows are filled with 0. A row dated outside the calendar
    adds its unit to the output but contributes no value.
    """
    (date_col,) = calendar.columns
    date_slots = with_date_position(calendar).selectExpr(
        f"`{date_col}`",
        f"int(position / {DATES_PER_BLOCK}) AS _block",
        f"position % {DATES_PER_BLOCK} AS _slot",
    )
    blocks = (
        join_by_date(df, date_slots, date=date_col)
        .groupBy(*keys, "_block")
        .agg(
            *(_aggregate_block(name, aggregate) for name, aggregate in measures.items())
        )
    )
    block_entry = F.when(
        F.col("_block").isNotNull(), F.struct("_block", F.struct(*measures))
    )
    return (
        spread(blocks, keys)
        .groupBy(*keys)
        .agg(F.map_from_entries(F.collect_list(block_entry)).alias("_blocks"))
        .withColumn(date_col, date_array(calendar))
        .select(
            *keys,
            date_col,
            *(_concat_blocks(name, F.size(date_col)) for name in measures),
        )
    )


@dataclass(frozen=True, order=True)
class Span:
    """An inclusive range of row offsets from ``nearest`` to ``farthest``: lags, or leads if ``ahead``."""

    nearest: int
    farthest: int
    ahead: bool = False

    @property
    def name(self) -> str:
        """Name of the array column holding the span's values, nearest first, truncated at the series boundary."""
        return f"_{'ahead' if self.ahead else 'back'}_{self.nearest}_{self.farthest}"

    def at(self, offset: int) -> Column:
        """Return the value ``offset`` rows away, or null if that is outside the series."""
        return F.expr(f"get({self.name}, {offset - self.nearest})")


def to_panel(
    series: DataFrame,
    spans: Collection[Span] = (),
    value_col: str = ColumnRoles.value,
    last_n: int | None = None,
) -> DataFrame:
    """Explode series to one row per unit and date, with an array of ``value_col`` lags or leads per span.

    With ``last_n``, only each unit's latest ``last_n`` rows are returned. Their spans still use the full series.
    """
    array_cols = [
        field.name for field in series.schema if isinstance(field.dataType, ArrayType)
    ]
    position = F.col("_position")
    remaining = F.size(array_cols[0]) - position

    def slice_span(span: Span) -> Column:
        source_col, current_index = (
            (value_col, position + 1) if span.ahead else ("_reversed", remaining)
        )
        length = span.farthest - span.nearest + 1
        return F.slice(source_col, current_index + span.nearest, length).alias(
            span.name
        )

    df = series.withColumn("_reversed", F.reverse(value_col)) if spans else series
    df = df.select("*", F.posexplode(array_cols[0]).alias("_position", "_first"))
    if last_n is not None:
        df = df.where(remaining <= last_n)
    return df.select(
        *(name for name in series.columns if name not in array_cols),
        F.col("_first").alias(array_cols[0]),
        *(F.col(name)[position].alias(name) for name in array_cols[1:]),
        *map(slice_span, sorted(spans)),
    )


def series_calendar(series: DataFrame) -> DataFrame:
    """Return the calendar of stored series. Every row holds the full calendar, so reading one is enough."""
    return to_panel(series.select("date").limit(1))


def _aggregate_block(measure: str, aggregate: Aggregate) -> Column:
    """Build an aggregate expression that returns an array with the measure's value for each date in a block."""
    slots = (
        F.expr(f"if(_slot = {slot}, coalesce(`{measure}`, 0), 0)")
        for slot in range(DATES_PER_BLOCK)
    )
    # Making the elements non-nullable lets Spark copy and sort them as primitives.
    return F.array(*(F.coalesce(aggregate(slot), F.lit(0)) for slot in slots)).alias(
        measure
    )


def _concat_blocks(measure: str, length: Column) -> Column:
    """Concatenate a unit's blocks of the measure in order, zero-filling any missing blocks."""
    zero_block = F.array_repeat(F.lit(0), DATES_PER_BLOCK)
    block_ids = F.sequence(F.lit(0), (length / DATES_PER_BLOCK).cast("int"))
    blocks = F.transform(
        block_ids,
        lambda block_id: F.coalesce(F.col("_blocks")[block_id][measure], zero_block),
    )
    return F.slice(F.flatten(blocks), 1, length).alias(measure)
