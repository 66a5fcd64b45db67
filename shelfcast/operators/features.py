"""Lag, rolling, calendar and label columns. Offsets count panel rows, not calendar days."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import calendar_parts, cyclical_encodings
from shelfcast.functions.rolling import RollingWindow, safe_growth_ratio
from shelfcast.functions.values import zero_if_negligible
from shelfcast.operators.series import Span, to_panel
from shelfcast.settings import FeatureSettings, ColumnRoles, require

ROLLING_PERCENTS = (10, 50, 90)


@dataclass(frozen=True)
class Features:
    """Named feature expressions and the lag/lead spans they depend on."""

    columns: Mapping[str, Column]
    spans: frozenset[Span] = frozenset()

    def __add__(self, other: "Features") -> "Features":
        return Features({**self.columns, **other.columns}, self.spans | other.spans)

    def without(self, names: Collection[str]) -> "Features":
        """Return a copy that excludes the named features."""
        remaining_columns = {
            name: column for name, column in self.columns.items() if name not in names
        }
        return Features(remaining_columns, self.spans)

    @property
    def rows_back(self) -> int:
        """Number of preceding rows required to compute every feature."""
        return max((span.farthest for span in self.spans if not span.ahead), default=0)


def lags(offsets: Sequence[int], value: str = ColumnRoles.value) -> Features:
    """Build one lag feature per row offset. Lag 0 is the current row's value."""
    span = _span_over(offsets)
    return Features({f"{value}_lag{k}": span.at(k) for k in offsets}, frozenset({span}))


def lags_and_ratios(
    first: int = 0, last: int = 14, value: str = ColumnRoles.value
) -> Features:
    """Build lags ``first`` through ``last`` and the ratio of each lag to the next older one."""
    lag_features = lags(range(first, last + 1), value)
    lag_cols = dict(enumerate(lag_features.columns.values(), first))
    ratios = {
        f"{value}_lag{k}_over_lag{k + 1}": safe_growth_ratio(
            lag_cols[k], lag_cols[k + 1]
        )
        for k in range(first, last)
    }
    return lag_features + Features(ratios)


def year_ago(
    period: int = 365, radius: int = 7, value: str = ColumnRoles.value
) -> Features:
    """Build seasonal lags within ``radius`` rows of the row one year earlier."""
    offsets = range(period - radius, period + radius + 1)
    span = _span_over(offsets)
    return Features(
        {f"{value}_y_ago_lag{k}": span.at(k) for k in offsets}, frozenset({span})
    )


def rolling_means(
    window_sizes: Sequence[int], value: str = ColumnRoles.value
) -> Features:
    """Build a rolling mean for each window size. Windows end at and include the current row."""
    span, windows = _windows(window_sizes)
    return Features(
        {f"{value}_roll_mean_w{w.rows}": w.mean() for w in windows}, frozenset({span})
    )


def rolling_nonzero_shares(
    window_sizes: Sequence[int], value: str = ColumnRoles.value
) -> Features:
    """Build the rolling share of non-zero values for each window size."""
    span, windows = _windows(window_sizes)
    shares = {
        f"{value}_roll_nonzero_prop_w{w.rows}": w.nonzero_share() for w in windows
    }
    return Features(shares, frozenset({span}))


def rolling_statistics(
    window_sizes: Sequence[int], value: str = ColumnRoles.value
) -> Features:
    """Build the absolute first difference and rolling level, dispersion and intermittency statistics."""
    span, windows = _windows(window_sizes)
    columns = {"abs_change": zero_if_negligible(F.abs(span.at(0) - span.at(1)))}
    for window in windows:
        statistics = {
            **{
                f"{value}_roll_q{percent}": window.percentile(percent)
                for percent in ROLLING_PERCENTS
            },
            f"{value}_roll_mean": window.mean(),
            f"non_zero_{value}_roll_mean": window.nonzero_mean(),
            f"{value}_roll_std": window.std(),
            f"{value}_roll_squared_sum": window.squared_sum(),
            f"{value}_roll_nonzero_prop": window.nonzero_share(),
            f"{value}_roll_zero_prop": 1 - window.nonzero_share(),
        }
        columns |= {
            f"{name}_w{window.rows}": column for name, column in statistics.items()
        }
    return Features(columns, frozenset({span}))


def label_name(horizon: int) -> str:
    """Return the label column name for a horizon, such as ``target_07``."""
    return f"target_{horizon:02d}"


def labels(horizons: Sequence[int]) -> Features:
    """Build one lead label per horizon. A label is null when its horizon is past the end of the series."""
    span = _span_over(horizons, ahead=True)
    return Features({label_name(h): span.at(h) for h in horizons}, frozenset({span}))


def sales_features(
    window_sizes: Sequence[int], value: str = ColumnRoles.value
) -> Features:
    """Build all model features derived from a unit's own sales history."""
    return (
        lags_and_ratios(value=value)
        + year_ago(value=value)
        + rolling_statistics(window_sizes, value)
    )


def demand_features(settings: FeatureSettings) -> Features:
    """Build the full feature set: sales features, calendar parts and their cyclical encodings."""
    roles = settings.roles
    calendar_features = Features(
        calendar_parts(roles.date) | cyclical_encodings(roles.date)
    )
    return sales_features(settings.windows, roles.value) + calendar_features


def featurize(
    series: DataFrame,
    features: Features,
    roles: ColumnRoles = ColumnRoles(),
    last: int | None = None,
    codegen_barrier_col: str | None = None,
) -> DataFrame:
    """Explode series into a panel with features, optionally for the ``last`` dates only. Needs no shuffle or sort."""
    return evaluate(
        to_panel(series, features.spans, roles.value, last),
        features,
        codegen_barrier_col or roles.unit,
    )


def evaluate(
    panel: DataFrame, features: Features, codegen_barrier_col: str = ColumnRoles.unit
) -> DataFrame:
    """Replace the span columns added by ``to_panel`` with the features computed from them.

    ``codegen_barrier_col`` is wrapped in ``unfused``. Do not filter on it: the filter would also be excluded
    from whole-stage code generation, and every input row would carry a copy of its entire series.
    """
    span_names = {span.name for span in features.spans}
    base_cols = [
        unfused(name) if name == codegen_barrier_col else name
        for name in panel.columns
        if name not in span_names
    ]
    return panel.select(
        *base_cols, *(column.alias(name) for name, column in features.columns.items())
    )


def unfused(col_name: str) -> Column:
    """Wrap a column in an identity expression that disables whole-stage code generation for its projection.

    Whole-stage codegen emits a projection as one Java method, and the JVM does not JIT-compile
    methods larger than 8 KB, which makes eighty features ten times slower. A projection that
    contains a lambda is generated as many small methods instead.
    """
    return F.transform(F.array(col_name), lambda x: x)[0].alias(col_name)


def _span_over(offsets: Iterable[int], ahead: bool = False) -> Span:
    offsets = list(offsets)
    require(
        min(offsets, default=-1) >= 0, "give one or more offsets, none of them negative"
    )
    return Span(min(offsets), max(offsets), ahead)


def _windows(window_sizes: Sequence[int]) -> tuple[Span, list[RollingWindow]]:
    require(
        min(window_sizes, default=0) >= 1, "give one or more positive window lengths"
    )
    span = Span(0, max(*window_sizes, 2) - 1)
    return span, [RollingWindow(span.name, size) for size in window_sizes]
