"""Synthetic test data for a small retail chain, covering edge cases in the input tables."""

import datetime as dt
import random
from math import inf, nan

FIRST = dt.date(2015, 11, 1)
LAST = dt.date(2016, 12, 10)
CLOSED_DATES = {dt.date(2015, 12, 25), dt.date(2016, 8, 15), dt.date(2016, 12, 6)}
DATES = [
    date
    for n in range((LAST - FIRST).days + 1)
    if (date := FIRST + dt.timedelta(n)) not in CLOSED_DATES
]
LARGE_ID = 2**40 + 1
LONG_ID = 'old, "quoted" é\\' * 20


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table in random order, keyed by table name."""
    rng = random.Random(7)
    tables = {
        "daily_sales": _make_daily_sales(rng),
        "sales_export": [
            (f"f{n % 2}.csv", n // 2 + 1, line)
            for n, (line, _) in enumerate(CSV_LINE_CASES)
        ],
        "unit_history": _make_history(rng),
        "history_updates": _make_updates(),
        "forecast_log": _make_forecasts(rng),
        "products": [
            (1, "DAIRY", 10, 1),
            (2, "dairy ", 9, 0),
            (3, None, None, None),
            (77, "UNSOLD", 1, 0),
        ],
        "stores": [
            (1, "Ålvik", "North", "super", 1),
            (2, "Ålvik", "North", "local", 10),
            (3, None, None, None, None),
            (4, "Idle", "South", "local", 2),
        ],
        "store_transactions": _make_transactions(rng),
        "oil_prices": [
            (date, rng.choice([40.5, 41.0, 44.25, None, nan, inf]))
            for date in DATES[::2]
        ],
        "holiday_events": _make_holidays(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


# CSV export lines, many deliberately malformed, each paired with its expected status.
CSV_LINE_CASES = [
    ("id,date,store_nbr,item_nbr,unit_sales,onpromotion", "skipped"),
    ("", "skipped"),
    ("1,2016-02-29,1,2,3.5,True", "valid"),
    ("1,2016-02-29,1,2,3.5,True", "valid"),
    ('"any id,2016-03-01,007,999999999999999999,-2,False', "valid"),
    (",2016-03-01,1,2,,", "valid"),
    ("1,1500-03-01,1,2,0,", "valid"),
    (" ", "rejected"),
    ("ID,date,store_nbr,item_nbr,unit_sales,onpromotion", "rejected"),
    ("1,2015-02-29,1,2,3,True", "rejected"),
    ("1,0000-01-01,1,2,3,True", "rejected"),
    ("1,2016-3-1,1,2,3,True", "rejected"),
    ("1,01/03/2016,1,2,3,True", "rejected"),
    ("1,2016-03-01,1,1000000000000000000,3,True", "rejected"),
    ("1,2016-03-01,-1,2,3,True", "rejected"),
    ("1,2016-03-01,١,2,3,True", "rejected"),
    ("1,2016-03-01,1,2,3.,True", "rejected"),
    ("1,2016-03-01,1,2,1e3,True", "rejected"),
    ("1,2016-03-01,1,2,NaN,True", "rejected"),
    ("1,2016-03-01,1,2, 3,True", "rejected"),
    ('1,2016-03-01,1,2,"2,5",True', "rejected"),
    ("1,2016-03-01,1,2,3,true", "rejected"),
    ("1,2016-03-01,1,2,3,True\n", "rejected"),
    ("1,2016-03-01,1,2,3,True,", "rejected"),
    ("1,2016-03-01,1,2,3", "rejected"),
    ("export halted " * 2000, "rejected"),
]


def _random_quantity(rng: random.Random, date: dt.date, level: float) -> float:
    return float(rng.randint(0, 4) + level * (2 if date.weekday() >= 5 else 1))


def _make_daily_sales(rng: random.Random) -> list[tuple]:
    # Reserve one date for a slow-moving unit only, and one for store 9, which is not in the stores table.
    common_dates = DATES[:40] + DATES[42:]
    dates_by_unit = {
        (1, 1): common_dates,
        (2, 1): [date for date in common_dates if rng.random() < 0.95],
        (1, 2): common_dates,
        (3, 2): common_dates,
        (LARGE_ID, 2): common_dates[10:],
        (2, 3): common_dates,
        (1, 9): [*common_dates, DATES[41]],
        (2, 2): DATES[::2],
        (3, 1): DATES[:100],
        (10, 1): DATES[-20:],
        (11, LARGE_ID): DATES[-2:],
        (12, 1): DATES[5:6],
    }
    rows = [
        (
            date,
            store,
            item,
            _random_quantity(rng, date, 1.25 * level),
            rng.choice([True, False, False, None]),
        )
        for level, ((item, store), dates) in enumerate(dates_by_unit.items())
        for date in dates
    ]
    rows += rng.sample(rows, 60) + [(DATES[300], 1, 1, 0.5, None)] * 500
    rows += [
        (rng.choice(DATES), 1, 2, quantity, True)
        for quantity in (None, nan, inf, -inf, -3.0, -0.0)
    ]
    rows += [(LAST + dt.timedelta(3), 1, 13, -1.0, None), (DATES[7], 5, 14, 0.0, None)]
    rng.shuffle(rows)
    return [(LARGE_ID + i, *row) for i, row in enumerate(rows)]


def _make_history(rng: random.Random) -> list[tuple]:
    common_dates = DATES[:200] + DATES[201:]
    dates_by_unit = {
        "1_1": common_dates,
        "1_1 ": common_dates[::3],
        "A": common_dates[:30],
        "a": common_dates[-30:],
        LONG_ID: common_dates,
    }
    rows = [
        (unit, date, _random_quantity(rng, date, 2.5 * level))
        for level, (unit, dates) in enumerate(dates_by_unit.items())
        for date in dates
    ]
    rows += rng.sample(rows, 60)
    rows += [("1_1", DATES[-3], quantity) for quantity in (None, nan, inf, -inf, -50.0)]
    rows += [("A", DATES[-4], quantity) for quantity in (0.1, 0.2, -0.3)] + [
        ("A", DATES[-9], -2.0)
    ]
    return [
        *rows,
        *(
            (None, LAST + dt.timedelta(9), 1.0),
            ("no date", None, 1.0),
            ("", DATES[3], 1.0),
        ),
        *(("only null", DATES[9], None), ("one day", DATES[200], 4.0)),
    ]


def _make_updates() -> list[tuple]:
    def make_timestamp(hour: int) -> dt.datetime:
        return dt.datetime(2017, 1, 1, hour, tzinfo=dt.UTC)

    rows = [
        (1, make_timestamp(2), "1_1", DATES[10], 7.0),
        (2, make_timestamp(1), "1_1", DATES[10], 8.0),
        (3, make_timestamp(1), "1_1", DATES[300], 1.0),
        (4, make_timestamp(1), "1_1", DATES[300], -2.0),
        (5, make_timestamp(3), "1_1 ", DATES[0], None),
        (6, make_timestamp(1), "1_1 ", DATES[0], 5.0),
        (7, make_timestamp(1), "one day", DATES[200], nan),
        (8, make_timestamp(1), "new", DATES[50], 3.0),
        (9, make_timestamp(1), "a", LAST + dt.timedelta(2), 6.0),
        (10, make_timestamp(1), "a", dt.date(2015, 12, 25), 0.0),
        (11, make_timestamp(1), "never seen", DATES[5], inf),
    ]
    return rows + rows[:3]


def _make_forecasts(rng: random.Random) -> list[tuple]:
    values = [-1.2, -0.0, 0.0, 0.5, 1.5, 2.5, 3.25, 7.5, 11.0, None, nan, inf]
    dates = [
        *DATES[-60:],
        dt.date(2015, 12, 3),
        dt.date(2016, 12, 6),
        LAST + dt.timedelta(1),
    ]
    rows = [
        (unit, date, model, date - dt.timedelta(lead_days), rng.choice(values))
        for unit in (
            "1_1",
            "1_1 ",
            "A",
            "a",
            LONG_ID,
            "only null",
            "no date",
            "unknown",
        )
        for date in dates
        for model, lead_days in (("trees", 7), ("trees", 3), ("Trees", 7))
    ]
    no_sales_rows = [
        ("only null", date, model, DATES[0], 1.0)
        for date in DATES[1:3]
        for model in ("x", "y")
    ]
    return rows + rng.sample(rows, 40) + no_sales_rows


def _make_transactions(rng: random.Random) -> list[tuple]:
    rows = [
        (date, store, rng.choice([None, 0, 80, 95, 120, 300]))
        for store in (1, 2, 4, 9)
        for date in DATES
        if rng.random() < 0.8
    ]
    return rows + rng.sample(rows, 30)


def _make_holidays() -> list[tuple]:
    return [
        *[(DATES[20], "Holiday", "Land", "Harvest", False)] * 2,
        (DATES[20], "Event", "North", None, False),
        *[(DATES[90], "Additional", "Land", 'Long,\n"quoted"', False)] * 3,
        (DATES[150], "Holiday", "Land", "", True),
        (DATES[153], "Transfer", "Land", "Moved", False),
        (DATES[153], "Holiday", "land ", "Other locale", False),
        (dt.date(2016, 8, 15), "Holiday", "Land", "Closed", False),
    ]
