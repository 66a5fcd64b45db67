"""Aggregate raw rows to one per unit and date, with per-task memory independent of table size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shelfcast.operators import joins
from shelfcast.operators.series import Aggregate


def aggregate_daily(
    df: DataFrame,
    key_cols: Sequence[str],
    measures: Mapping[str, Aggregate],
    date_col: str = "date",
) -> DataFrame:
    """Return one row per unit and date. Each aggregate must be able to merge its own partial results, like sum.

    There are nearly as many groups as rows, so map-side aggregation would save little and hold a task's
    entire input in memory. The rows are counted and repartitioned first instead. Only hot keys, which
    reduce to one row per calendar date, are pre-aggregated before the shuffle.
    """

    def aggregate_measures(input_df: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_fn(input_df[name]).alias(name) for name, agg_fn in measures.items()
        )
        return input_df.groupBy(*key_cols, date_col).agg(*agg_exprs)

    df = df.select(*key_cols, date_col, *measures)
    if df.count() <= joins.TASK_ROWS:
        return aggregate_measures(df)
    row_count, hot_keys = joins.count_with_hot_keys(df, key_cols)
    if not hot_keys.isEmpty():
        preaggregated_df = aggregate_measures(
            joins.lookup_join(df, hot_keys, key_cols, "left_semi")
        )
        df = joins.lookup_join(df, hot_keys, key_cols, "left_anti").unionByName(
            preaggregated_df
        )
    return aggregate_measures(joins.repartition_by_row_count(df, row_count, *key_cols))
