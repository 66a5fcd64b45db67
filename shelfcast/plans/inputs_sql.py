"""DuckDB SQL fragments shared by the other SQL modules.

The reference queries favour simplicity over scalability and serve as an independent check on the
Spark jobs. The ``*_CTES`` constants are comma-separated lists of common table expressions.
"""

UNIT_ID = "item_nbr || '_' || store_nbr"

VALID_SALES_CTES = f"""
kept AS (
    SELECT *, {UNIT_ID} AS unit_id FROM daily_sales WHERE isfinite(unit_sales) AND unit_sales >= 0
)"""

ACTIVITY_CTES = f"""{VALID_SALES_CTES},
gaps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY unit_id ORDER BY date) AS gap
    FROM (SELECT unit_id, item_nbr, store_nbr, date, sum(unit_sales) AS sales FROM kept GROUP BY ALL)
),
activity AS (
    SELECT unit_id, item_nbr, store_nbr, count(*) AS sale_dates, sum(sales) AS total_sales,
           min(date) AS first_date, max(date) AS last_date,
           sum(gap) / count(gap) AS mean_gap, var_samp(gap) AS gap_variance,
           count(*) / (SELECT count(DISTINCT date) FROM kept) AS presence,
           CAST((SELECT max(date) FROM kept) - max(date) AS INT) AS recency_days
    FROM gaps GROUP BY unit_id, item_nbr, store_nbr
),
stable_units AS (FROM activity WHERE mean_gap <= 2 AND presence > 0.9 AND recency_days < 91),
stable AS (FROM kept WHERE unit_id IN (SELECT unit_id FROM stable_units))"""


def _panel_cte(sales_table: str) -> str:
    return f"""
panel AS (
    SELECT unit_id, item_nbr, store_nbr, date,
           coalesce(total, 0) AS unit_sales, CAST(coalesce(promoted, false) AS INT) AS onpromotion
    FROM (SELECT *, unnest((SELECT list(DISTINCT date) FROM {sales_table})) AS date
          FROM (SELECT DISTINCT unit_id, item_nbr, store_nbr FROM {sales_table}))
    LEFT JOIN (SELECT unit_id, date, sum(unit_sales) AS total, bool_or(onpromotion) AS promoted
               FROM {sales_table} GROUP BY ALL) USING (unit_id, date)
)"""


FULL_PANEL_CTES = f"{VALID_SALES_CTES},{_panel_cte('kept')}"
STABLE_PANEL_CTES = f"{ACTIVITY_CTES},{_panel_cte('stable')}"

HISTORY_CTES = """
history AS (
    SELECT unit_id, date, count(*) AS n_rows,
           coalesce(round(sum(unit_sales) FILTER (isfinite(unit_sales)), 9), 0) + 0 AS unit_sales
    FROM unit_history WHERE unit_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)"""


def keyed_panel_cte(history_table: str) -> str:
    """Build the zero-filled ``panel`` CTE, with a row for every unit and date in a daily history."""
    return f"""
panel AS (
    SELECT unit_id, date, coalesce(unit_sales, 0) AS unit_sales
    FROM (SELECT unit_id, unnest((SELECT list(DISTINCT date) FROM {history_table})) AS date
          FROM (SELECT DISTINCT unit_id FROM {history_table}))
    LEFT JOIN {history_table} USING (unit_id, date)
)"""


HISTORY_PANEL_CTES = f"{HISTORY_CTES},{keyed_panel_cte('history')}"

HOLIDAY_CTES = """
holidays AS (
    SELECT date, CAST(max(n) AS INT) AS holiday_count
    FROM (SELECT locale_name, date, count(*) AS n FROM holiday_events WHERE NOT transferred GROUP BY ALL)
    GROUP BY date
)"""
IS_HOLIDAY = "coalesce(holiday_count, 0) AS is_holiday"

FORECAST_ACTUAL_CTES = f"""{HISTORY_CTES},
raw_pairs AS (
    SELECT forecast_log.*, coalesce(unit_sales, 0) AS actual
    FROM forecast_log LEFT JOIN history USING (unit_id, date)
    WHERE isfinite(prediction)
      AND unit_id IN (SELECT unit_id FROM history) AND date IN (SELECT date FROM history)
),
pairs AS (
    SELECT *, CAST(month(date) AS INT) AS month,
           if(actual = 0, if(prediction = 0, 0, 1), abs(actual - prediction) / actual) AS ape
    FROM (SELECT * REPLACE (round_even(greatest(prediction, 0), 0) + 0 AS prediction),
                 prediction AS raw_prediction
          FROM raw_pairs)
)"""

WAPE = "sum(abs(actual - prediction)) / nullif(sum(actual), 0) AS wape"
ERROR_METRICS = f"count(*) AS n, {WAPE}, avg(abs(actual - prediction)) AS mae"
UNIT_DATE_WINDOW = "PARTITION BY unit_id ORDER BY date"


def summary_stats_sql(
    value: str, percents: range | tuple[int, ...] = range(10, 100, 10)
) -> str:
    """Build a select list of summary statistics for a column."""
    value = f"CAST({value} AS DOUBLE)"
    percentiles = ", ".join(
        f"quantile_cont({value}, {p / 100}) AS p{p}" for p in percents
    )
    return f"""count({value}) AS n, avg({value}) AS mean, stddev_samp({value}) AS std,
       min({value}) AS min_value, {percentiles}, max({value}) AS max_value"""


def histogram_sql(table: str, key: str, value: str) -> str:
    """Build a query that counts units in 50 equal-width bins of ``value`` for each ``key``."""
    return f"""
SELECT {key}, bin, lo + bin * (hi - lo) / 50 AS bin_start, count(*) AS n_units, count(*) / max(units) AS share
FROM (SELECT *, CAST(if(hi = lo, 0, least(floor(50 * ({value} - lo) / (hi - lo) + 1e-9), 49)) AS INT) AS bin
      FROM (SELECT *, min({value}) OVER w AS lo, max({value}) OVER w AS hi, count(*) OVER w AS units
            FROM {table} WINDOW w AS (PARTITION BY {key})))
GROUP BY ALL"""


def lag_sql(offset: int) -> str:
    """Build an expression for the unit's sales ``offset`` rows earlier."""
    return f"lag(unit_sales, {offset}) OVER ({UNIT_DATE_WINDOW})"


def lead_sql(offset: int) -> str:
    """Build an expression for the unit's sales ``offset`` rows later."""
    return f"lead(unit_sales, {offset}) OVER ({UNIT_DATE_WINDOW})"


def snap_to_zero_sql(value: str) -> str:
    """Build an expression that replaces near-zero floating-point error with 0."""
    return f"if(abs({value}) < 1e-9, 0, {value})"


def rolling_sql(aggregate: str, window_size: int) -> str:
    """Build a per-unit rolling aggregate that is null until the window has ``window_size`` rows."""
    frame = f"OVER ({UNIT_DATE_WINDOW} ROWS {window_size - 1} PRECEDING)"
    return f"if(count(*) {frame} = {window_size}, {snap_to_zero_sql(f'{aggregate} {frame}')}, NULL)"
