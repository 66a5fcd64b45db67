"""Calendar parts of a date and their cyclical encodings."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.values import zero_if_negligible
from shelfcast.settings import require

# Period of each calendar part. Week 53 and day 366 wrap around into the next cycle.
CYCLE_LENGTHS = {"dayofweek": 7, "day": 31, "dayofyear": 365, "week": 52, "month": 12}


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Extract the calendar year, month, weekday (Monday is 0), day of month, day of year and ISO week."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "dayofweek": F.weekday(date),
        "day": F.dayofmonth(date),
        "dayofyear": F.dayofyear(date),
        "week": F.weekofyear(date),
    }


def cyclical_encodings(
    date: Column | str, parts: Iterable[str] = tuple(CYCLE_LENGTHS)
) -> dict[str, Column]:
    """Encode each calendar part as a sine and cosine pair, so that December is adjacent to January."""
    part_values = calendar_parts(date)
    encodings = {}
    for part in parts:
        require(
            part in CYCLE_LENGTHS,
            f"cannot encode {part!r}; choose from {', '.join(CYCLE_LENGTHS)}",
        )
        angle = part_values[part] * (math.tau / CYCLE_LENGTHS[part])
        encodings[f"{part}_sin"] = zero_if_negligible(F.sin(angle))
        encodings[f"{part}_cos"] = zero_if_negligible(F.cos(angle))
    return encodings


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date, F.weekday(date))


def year_month(date: Column | str) -> Column:
    """Return the year and month as a ``yyyyMM`` integer, such as 201708."""
    return F.year(date) * 100 + F.month(date)
