"""Settings shared by the jobs. All are immutable and validated on construction."""

import datetime as dt
from dataclasses import dataclass


def require(condition: bool, message: str) -> None:
    """Raise ``ValueError`` if ``condition`` is false, so invalid settings fail before a job starts."""
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class ColumnRoles:
    """Names of the columns that hold the series key, the date and the quantity sold."""

    unit: str = "unit_id"
    date: str = "date"
    value: str = "unit_sales"

    def __post_init__(self) -> None:
        require(
            len({self.unit, self.date, self.value}) == 3,
            "each role needs its own column",
        )


@dataclass(frozen=True)
class StabilityThresholds:
    """Thresholds a unit must meet to be selected for modelling.

    A stable unit averages at most ``max_mean_gap`` days between sales, sells on a fraction of all dates
    greater than ``min_presence``, and last sold fewer than ``idle_days`` days before the latest date.
    """

    max_mean_gap: float = 2.0
    min_presence: float = 0.9
    idle_days: int = 91

    def __post_init__(self) -> None:
        require(0 <= self.min_presence <= 1, "min_presence is a share between 0 and 1")


@dataclass(frozen=True)
class FeatureSettings:
    """Feature configuration and forecast horizon (in rows) for the demand model.

    ``excluded`` lists feature matrix columns to omit from the model input; unknown names are
    ignored. It defaults to the raw date parts, since the model uses their encodings instead.
    """

    roles: ColumnRoles = ColumnRoles()
    horizon: int = 7
    windows: tuple[int, ...] = (7, 14, 21)
    excluded: tuple[str, ...] = (
        "year",
        "month",
        "dayofweek",
        "day",
        "dayofyear",
        "week",
    )

    def __post_init__(self) -> None:
        require(self.horizon >= 1, "the horizon is at least one row")
        require(
            min(self.windows, default=0) >= 1,
            "give one or more positive window lengths",
        )


@dataclass(frozen=True)
class FoldSettings:
    """Fold configuration for the sliding-window backtest.

    Dates from ``test_start`` onward are split into folds of ``fold_dates`` dates. Each fold's model
    trains on the preceding ``train_days`` calendar days, excluding the last ``gap_days``. A gap equal
    to the horizon prevents label leakage from the test period.
    """

    test_start: dt.date = dt.date(2016, 8, 15)
    fold_dates: int = 92
    train_days: int = 182
    gap_days: int = 0

    def __post_init__(self) -> None:
        require(self.fold_dates >= 1, "a fold has at least one date")
        require(
            0 <= self.gap_days < self.train_days, "the gap must leave days to train on"
        )
