"""Forecast post-processing and error metrics.

The metrics read two columns, by default ``actual`` and ``prediction``. Rows where either is null are
excluded from every metric.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.values import as_column


def clean_forecast(prediction: Column | str = "prediction") -> Column:
    """Convert a forecast to an order quantity by clipping at 0 and rounding half to even."""
    prediction = as_column(prediction)
    return F.when(prediction <= 0, 0.0).otherwise(F.rint(prediction))


def absolute_error(actual: str = "actual", prediction: str = "prediction") -> Column:
    """Return the absolute difference between the actual and the prediction."""
    return F.abs(F.col(actual) - F.col(prediction))


def percentage_error(actual: str = "actual", prediction: str = "prediction") -> Column:
    """Return absolute error / actual. For a zero actual, return 0 if the forecast is exact, else 1."""
    error = absolute_error(actual, prediction)
    return F.when(F.col(actual) == 0, F.signum(error)).otherwise(error / F.col(actual))


def unguarded_percentage_error(
    actual: str = "actual", prediction: str = "prediction"
) -> Column:
    """Return absolute error / actual. For a zero actual, return null if the forecast is exact, else inf."""
    error = absolute_error(actual, prediction)
    return F.when(F.col(actual) != 0, error / F.col(actual)).when(error > 0, math.inf)


def wape(actual: str = "actual", prediction: str = "prediction") -> Column:
    """Aggregate function: return total absolute error / total actual sales, or null if sales sum to 0."""
    paired_actual = F.when(F.col(prediction).isNotNull(), F.col(actual))
    return F.try_divide(F.sum(absolute_error(actual, prediction)), F.sum(paired_actual))


def mae(actual: str = "actual", prediction: str = "prediction") -> Column:
    """Aggregate function: return the mean absolute error."""
    return F.avg(absolute_error(actual, prediction))


def error_summary(
    actual: str = "actual", prediction: str = "prediction"
) -> list[Column]:
    """Return the standard report aggregates: ``n`` (the count of non-null pairs), ``wape`` and ``mae``."""
    return [
        F.count(absolute_error(actual, prediction)).alias("n"),
        wape(actual, prediction).alias("wape"),
        mae(actual, prediction).alias("mae"),
    ]
