"""Rolling-window statistics over a unit's most recent values."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.values import zero_if_negligible


@dataclass(frozen=True)
class RollingWindow:
    """A window over the first ``rows`` elements of the array column ``past``, ordered newest first.

    Every statistic is null if the array is shorter than the window. Sums are unrolled because Spark
    generates code for plain arithmetic but interprets the lambda passed to ``aggregate``.
    """

    past: str
    rows: int

    def _sum_of(self, template: str) -> Column:
        """Sum a SQL template over the window, where ``{x}`` is each value and ``{now}`` is the newest."""
        elements = [f"get(`{self.past}`, {index})" for index in range(self.rows)]
        return F.expr(
            " + ".join(
                template.format(x=element, now=elements[0]) for element in elements
            )
        )

    @cached_property
    def _total(self) -> Column:
        return self._sum_of("{x}")

    @cached_property
    def _ascending(self) -> Column:
        is_full = F.size(self.past) >= self.rows
        return F.sort_array(F.when(is_full, F.slice(self.past, 1, self.rows)))

    @cached_property
    def _nonzero_rows(self) -> Column:
        return F.array_size(F.array_remove(self._ascending, 0.0))

    def percentile(self, percent: int) -> Column:
        """Return the exact percentile, interpolated linearly between the two nearest values."""
        index, remainder = divmod(percent * (self.rows - 1), 100)
        lower = self._ascending[index]
        if remainder == 0:
            return lower
        return zero_if_negligible(
            lower + (self._ascending[index + 1] - lower) * (remainder / 100)
        )

    def mean(self) -> Column:
        """Return the mean of all values."""
        return zero_if_negligible(self._total / self.rows)

    def nonzero_mean(self) -> Column:
        """Return the mean of the non-zero values, or null if there are none."""
        return zero_if_negligible(F.try_divide(self._total, self._nonzero_rows))

    def std(self) -> Column:
        """Return the sample standard deviation.

        Values are shifted by the newest value, which keeps the one-pass formula numerically stable
        at any sales level and exact for a constant series.
        """
        shifted_sum = self._sum_of("({x} - {now})")
        shifted_sum_sq = self._sum_of("({x} - {now}) * ({x} - {now})")
        variance = F.try_divide(
            shifted_sum_sq - shifted_sum * shifted_sum / self.rows, F.lit(self.rows - 1)
        )
        return zero_if_negligible(F.sqrt(variance))

    def squared_sum(self) -> Column:
        """Return the sum of squares."""
        return self._sum_of("{x} * {x}")

    def nonzero_share(self) -> Column:
        """Return the fraction of rows with a non-zero value (a sale or a return)."""
        return self._nonzero_rows / self.rows


def safe_growth_ratio(current: Column, previous: Column) -> Column:
    """Return ``current / previous``.

    If ``previous`` is 0, return 1 when ``current`` is 0, 2 when it is positive and null when negative.
    """
    zero_base_ratio = F.when(current == 0, 1.0).when(current > 0, 2.0)
    return F.when(previous == 0, zero_base_ratio).otherwise(current / previous)
