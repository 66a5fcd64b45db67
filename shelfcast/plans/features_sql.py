"""DuckDB reference queries for the feature jobs."""

from shelfcast.operators.enrichment import CATEGORIES
from shelfcast.plans.inputs_sql import (
    HISTORY_PANEL_CTES,
    HOLIDAY_CTES,
    IS_HOLIDAY,
    STABLE_PANEL_CTES,
    lag_sql,
    lead_sql,
    rolling_sql,
    snap_to_zero_sql,
)

_DATE_PART_EXPRS = {
    "year": "year(date)",
    "month": "month(date)",
    "dayofweek": "(isodow(date) - 1)",
    "day": "day(date)",
    "dayofyear": "dayofyear(date)",
    "week": "week(date)",
}
_CALENDAR_COLUMNS = ", ".join(
    f"CAST({expr} AS INT) AS {name}" for name, expr in _DATE_PART_EXPRS.items()
)

_CYCLICAL_COLUMNS = ", ".join(
    f"{snap_to_zero_sql(f'{trig_fn}(2 * pi() * {_DATE_PART_EXPRS[name]} / {period})')} AS {name}_{trig_fn}"
    for name, period in {
        "dayofweek": 7,
        "day": 31,
        "dayofyear": 365,
        "week": 52,
        "month": 12,
    }.items()
    for trig_fn in ("sin", "cos")
)

_WINDOW_AGGREGATES = {
    "unit_sales_roll_q10": "quantile_cont(unit_sales, 0.1)",
    "unit_sales_roll_q50": "quantile_cont(unit_sales, 0.5)",
    "unit_sales_roll_q90": "quantile_cont(unit_sales, 0.9)",
    "unit_sales_roll_mean": "avg(unit_sales)",
    "non_zero_unit_sales_roll_mean": "avg(nullif(unit_sales, 0))",
    "unit_sales_roll_std": "stddev_samp(unit_sales)",
    "unit_sales_roll_squared_sum": "sum(unit_sales * unit_sales)",
    "unit_sales_roll_nonzero_prop": "avg(CAST(unit_sales <> 0 AS INT))",
    "unit_sales_roll_zero_prop": "avg(CAST(unit_sales = 0 AS INT))",
}
_ROLLING_COLUMNS = f"abs(unit_sales - {lag_sql(1)}) AS abs_change, " + ", ".join(
    f"{rolling_sql(aggregate, window)} AS {name}_w{window}"
    for window in (7, 14, 21)
    for name, aggregate in _WINDOW_AGGREGATES.items()
)

_LAG_COLUMNS = ", ".join(f"{lag_sql(k)} AS unit_sales_lag{k}" for k in range(15))

_LAG_RATIO_COLUMNS = ", ".join(
    f"""CASE WHEN {lag_sql(k + 1)} <> 0 THEN {lag_sql(k)} / {lag_sql(k + 1)}
             WHEN {lag_sql(k + 1)} = 0 AND {lag_sql(k)} = 0 THEN 1
             WHEN {lag_sql(k + 1)} = 0 AND {lag_sql(k)} > 0 THEN 2
        END AS unit_sales_lag{k}_over_lag{k + 1}""" for k in range(14)
)

_YEAR_AGO_COLUMNS = ", ".join(
    f"{lag_sql(k)} AS unit_sales_y_ago_lag{k}" for k in range(358, 373)
)

_SALES_FEATURE_COLUMNS = (
    f"{_LAG_COLUMNS}, {_LAG_RATIO_COLUMNS}, {_YEAR_AGO_COLUMNS}, {_ROLLING_COLUMNS}"
)

_HOLIDAY_DISTANCE_CTES = f"""{HOLIDAY_CTES},
distances AS (
    SELECT date,
           (SELECT CAST(min(h.date) - d.date AS INT) FROM holidays h WHERE h.date >= d.date)
               AS d_to_holiday_future,
           (SELECT CAST(d.date - max(h.date) AS INT) FROM holidays h WHERE h.date <= d.date)
               AS d_to_holiday_past
    FROM (SELECT DISTINCT date FROM panel) d
)"""

CALENDAR_FEATURES = f"""
SELECT date, strftime(date, '%Y-%m-%d') AS date_text, {_CALENDAR_COLUMNS}, {_CYCLICAL_COLUMNS}
FROM (SELECT DISTINCT date FROM daily_sales)
"""

ROLLING_FEATURES = f"WITH {HISTORY_PANEL_CTES} SELECT *, {_ROLLING_COLUMNS} FROM panel"

LAG_FEATURES = f"WITH {HISTORY_PANEL_CTES} SELECT *, {_LAG_COLUMNS}, {_LAG_RATIO_COLUMNS} FROM panel"

YEAR_AGO_LAGS = f"WITH {HISTORY_PANEL_CTES} SELECT *, {_YEAR_AGO_COLUMNS} FROM panel"

HORIZON_LABELS = f"""
WITH {HISTORY_PANEL_CTES}
SELECT *, {", ".join(f"{lead_sql(h)} AS target_{h:02d}" for h in range(1, 8))} FROM panel
"""

HOLIDAY_DISTANCE_FEATURES = f"""
WITH {HISTORY_PANEL_CTES}, {_HOLIDAY_DISTANCE_CTES}
SELECT * FROM panel JOIN distances USING (date)
"""

_TARGET_ENCODING_COLUMNS = ", ".join(
    f"(coalesce(sum(unit_sales) {frame}, 0) + prior) / (count(*) {frame} + 1) AS {name}_encoded"
    for name in CATEGORIES
    for frame in [
        f"OVER (PARTITION BY {name} ORDER BY date RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)"
    ]
)

CATEGORY_TARGET_ENCODING = f"""
WITH {STABLE_PANEL_CTES},
described AS (
    SELECT *, avg(unit_sales) FILTER (date < DATE '2016-08-15') OVER () AS prior
    FROM panel LEFT JOIN products USING (item_nbr) JOIN stores USING (store_nbr)
)
SELECT unit_id, date, {_TARGET_ENCODING_COLUMNS} FROM described
"""

BUILD_FEATURE_MATRIX = f"""
WITH {HISTORY_PANEL_CTES} SELECT *, {_SALES_FEATURE_COLUMNS}, {_CALENDAR_COLUMNS}, {_CYCLICAL_COLUMNS} FROM panel
"""

BUILD_ENRICHED_FEATURES = f"""
WITH {STABLE_PANEL_CTES}, {_HOLIDAY_DISTANCE_CTES}
SELECT unit_id, item_nbr, store_nbr, family, class, city, state, type, cluster,
       date, unit_sales, onpromotion, {IS_HOLIDAY}, d_to_holiday_future, d_to_holiday_past,
       {_CALENDAR_COLUMNS}, {_SALES_FEATURE_COLUMNS}, {lead_sql(7)} AS target_07
FROM panel LEFT JOIN holidays USING (date) JOIN distances USING (date)
LEFT JOIN products USING (item_nbr) JOIN stores USING (store_nbr)
"""

_MODEL_ROW_CTES = f"""{HISTORY_PANEL_CTES},
model_rows AS (
    SELECT unit_id, date, coalesce(COLUMNS(* EXCLUDE (unit_id, date, target_07)), -999), target_07
    FROM (SELECT *, {_SALES_FEATURE_COLUMNS}, {_CYCLICAL_COLUMNS}, {lead_sql(7)} AS target_07 FROM panel)
)"""

TRAINING_ROWS = (
    f"WITH {_MODEL_ROW_CTES} SELECT * FROM model_rows WHERE target_07 IS NOT NULL"
)

FORECAST_ROWS = f"""
WITH {_MODEL_ROW_CTES} SELECT * EXCLUDE (target_07) FROM model_rows WHERE target_07 IS NULL
"""
