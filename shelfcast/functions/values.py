"""Column helpers for keys and numeric values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point rounding error, such as the result of 0.1 + 0.2 - 0.3, is far below this threshold.
ZERO_TOLERANCE = 1e-9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def unit_key(
    item: Column | str = "item_nbr", store: Column | str = "store_nbr"
) -> Column:
    """Build a unit's composite string key, ``<item>_<store>``."""
    return F.concat_ws("_", item, store)


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null.

    Spark orders NaN above infinity, so two comparisons suffice, and both push down to the Parquet scan.
    """
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), as_column(value))


def finite_sum(value: Column | str) -> Column:
    """Aggregate function: return the sum of the finite values, or 0 if there are none."""
    return F.coalesce(F.sum(finite_or_null(value)), F.lit(0.0))


def zero_if_negligible(value: Column) -> Column:
    """Replace magnitudes below ``ZERO_TOLERANCE`` with 0, so sales offset by returns net to exactly 0."""
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def net_sum(value: Column | str) -> Column:
    """Aggregate function: return the sum, or exactly 0 if the values cancel up to rounding error."""
    return zero_if_negligible(F.sum(value))


def to_indicator(value: Column | str) -> Column:
    """Return 1 for true, and 0 for false or null."""
    return F.when(as_column(value), 1).otherwise(0)
