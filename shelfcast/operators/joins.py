"""Join helpers that handle large tables and skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from shelfcast.sources.folders import checkpoint

BROADCAST_LIMIT_BYTES = 64 * 2**20

# Row count above which a key is considered hot. Set well above the number of dates in a calendar.
HOT_KEY_ROWS = 100_000
# Only the most frequent keys need skew handling: any key beyond this limit has under 0.1% of the rows.
MAX_HOT_KEYS = 1000

# Target rows per task when sorting or grouping narrow rows, regardless of spark.sql.shuffle.partitions.
TASK_ROWS = 500_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key.

    The lookup table may be any size, so there is no broadcast hint: Spark broadcasts it when it is
    below the session's threshold. Otherwise both sides are shuffled, and adaptive query execution
    (AQE) splits skewed partitions across tasks.

    Null keys match each other. Null-safe equality also keeps the skew optimization available: AQE
    only splits joins that have their own shuffles, and with plain equality the join would share a
    shuffle with an upstream or downstream aggregation on the same keys.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hot keys, capped at ``MAX_HOT_KEYS`` so that they can be broadcast."""
    return count_with_hot_keys(df, keys)[1]


def count_with_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[int, DataFrame]:
    """Return the total row count and the hot keys, computed in a single pass."""
    hot_key_or_null = F.when(F.col("count") > HOT_KEY_ROWS, F.struct(*keys)).alias(
        "key"
    )
    counts = checkpoint(
        df.groupBy(*keys)
        .count()
        .groupBy(hot_key_or_null)
        .agg(F.sum("count").alias("count"))
    )
    top_keys = (
        counts.where(F.col("key").isNotNull())
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return counts.agg(F.sum("count")).first()[0] or 0, F.broadcast(
        checkpoint(top_keys.select("key.*"))
    )


def repartition_by_row_count(df: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition by non-skewed keys, with one partition per ``TASK_ROWS`` rows and at least one per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(count / TASK_ROWS), cores), *keys)


class MeasuredTable:
    """A derived lookup table with one row per key, checkpointed and sized to choose a join strategy.

    Spark can only estimate the size of an aggregate, and it starts shuffling the other side of the
    join before the actual size is known. Measuring first lets a small table be broadcast immediately.
    A large table uses a sort-merge join with bounded task sizes, except that rows with a hot key
    skip the shuffle and are joined to a broadcast of their few matching lookup rows.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]) -> None:
        self._table = checkpoint(lookup_df)
        self._keys = keys
        total_bytes = F.coalesce(
            F.sum(_estimate_bytes(F.struct("*"), lookup_df.schema)), F.lit(0)
        )
        self._count, self._bytes = self._table.agg(F.count("*"), total_bytes).first()

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to this table, with the same result as ``lookup_join``."""
        lookup_df, keys = self._table, self._keys
        if self._bytes <= BROADCAST_LIMIT_BYTES:
            return lookup_join(df, F.broadcast(lookup_df), keys, how)
        count, hot_keys = count_with_hot_keys(df, keys)
        if hot_keys.isEmpty():
            return self._merge(df, count, how)

        non_hot_joined = self._merge(
            lookup_join(df, hot_keys, keys, "left_anti"), count, how
        )
        hot_lookup = F.broadcast(lookup_join(lookup_df, hot_keys, keys, "left_semi"))
        return non_hot_joined.unionByName(
            lookup_join(
                lookup_join(df, hot_keys, keys, "left_semi"), hot_lookup, keys, how
            )
        )

    def _merge(self, df: DataFrame, count: int, how: str) -> DataFrame:
        """Sort-merge join on a key struct so that nulls match. Null-safe equality would add another shuffle."""
        df, lookup_df = (
            repartition_by_row_count(
                side.withColumn("_key", F.struct(*self._keys)),
                count + self._count,
                "_key",
            )
            for side in (df, self._table)
        )
        return df.join(lookup_df.drop(*self._keys).hint("merge"), "_key", how).drop(
            "_key"
        )


def join_by_date(
    df: DataFrame, date_lookup_df: DataFrame, how: str = "left", date: str = "date"
) -> DataFrame:
    """Broadcast join to a table with one row, or a small fixed number of rows, per date.

    Such a table grows by at most 366 dates a year regardless of the number of units, so it is safe
    to broadcast, which avoids shuffling ``df``.
    """
    return df.join(F.broadcast(date_lookup_df), date, how)


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate an upper bound on the in-memory size of a number, string, numeric array or struct."""
    if isinstance(kind, StructType):
        return sum(_estimate_bytes(value[field.name], field.dataType) for field in kind)
    if isinstance(kind, StringType):
        return 24 + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, ArrayType):
        return 32 + 9 * F.coalesce(F.array_size(value), F.lit(0))
    return F.lit(16)
