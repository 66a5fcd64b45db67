"""DuckDB reference queries for the fold and baseline jobs."""

from shelfcast.plans.inputs_sql import (
    ERROR_METRICS,
    FULL_PANEL_CTES,
    HISTORY_PANEL_CTES,
    VALID_SALES_CTES,
    STABLE_PANEL_CTES,
    WAPE,
    lag_sql,
    lead_sql,
    rolling_sql,
)


def _folds_cte(source_table: str) -> str:
    return f"""
folds AS (
    SELECT *, min(date) OVER (PARTITION BY fold) AS fold_start,
           count(*) OVER (PARTITION BY fold) AS fold_dates
    FROM (SELECT date, CAST((row_number() OVER (ORDER BY date) - 1) // 92 AS INT) AS fold
          FROM (SELECT DISTINCT date FROM {source_table} WHERE date >= DATE '2016-08-15'))
)"""


_VALID_PAIR_CONDITION = "actual IS NOT NULL AND prediction IS NOT NULL"

TIME_FOLDS = f"WITH {VALID_SALES_CTES}, {_folds_cte('kept')} SELECT * FROM folds"

BACKTEST_SPLITS = f"""
WITH {STABLE_PANEL_CTES}, {_folds_cte("panel")},
bounds AS (SELECT fold, min(date) AS first_date, max(date) AS last_date FROM folds GROUP BY fold)
SELECT fold, unit_id, date, if(date < first_date, 'train', 'test') AS role, cluster, target_07
FROM (SELECT *, {lead_sql(7)} AS target_07 FROM panel) JOIN stores USING (store_nbr)
JOIN bounds ON date BETWEEN first_date - 182 AND last_date
WHERE cluster IS NOT NULL AND target_07 IS NOT NULL
"""

TRAILING_MEAN_BACKTEST = f"""
WITH {FULL_PANEL_CTES}
SELECT unit_id, {ERROR_METRICS}
FROM (SELECT unit_id, {rolling_sql("avg(unit_sales)", 7)} AS prediction, {lead_sql(7)} AS actual FROM panel)
WHERE {_VALID_PAIR_CONDITION} GROUP BY unit_id
"""

BASELINE_BACKTEST_BY_CLUSTER = f"""
WITH {STABLE_PANEL_CTES}, {_folds_cte("panel")},
forecasts AS (
    SELECT *, unnest(['last_week', 'mean_7', 'year_ago']) AS model, unnest(predictions) AS prediction
    FROM (SELECT store_nbr, date, {lead_sql(7)} AS actual,
                 [unit_sales, {rolling_sql("avg(unit_sales)", 7)}, {lag_sql(358)}] AS predictions
          FROM panel)
)
SELECT cluster, fold, model, {ERROR_METRICS}
FROM forecasts JOIN folds USING (date) JOIN stores USING (store_nbr)
WHERE cluster IS NOT NULL AND {_VALID_PAIR_CONDITION} GROUP BY ALL
"""

BASELINE_ERROR_BY_HORIZON = f"""
WITH {HISTORY_PANEL_CTES},
by_window AS (
    SELECT actuals, unnest([7, 14, 21]) AS window_rows, unnest(means) AS prediction
    FROM (SELECT [{", ".join(rolling_sql("avg(unit_sales)", window) for window in (7, 14, 21))}] AS means,
                 [{", ".join(lead_sql(horizon) for horizon in range(1, 8))}] AS actuals
          FROM panel)
)
SELECT window_rows, horizon, {ERROR_METRICS}
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS horizon, unnest(actuals) AS actual FROM by_window)
WHERE {_VALID_PAIR_CONDITION} GROUP BY ALL
"""

PERISHABLE_WEIGHTED_ERROR = f"""
WITH {FULL_PANEL_CTES}
SELECT store_nbr, count(*) AS n, {WAPE},
       sum(weight * abs(actual - prediction)) / nullif(sum(weight * actual), 0) AS weighted_wape
FROM (SELECT store_nbr, unit_sales AS prediction, {lead_sql(7)} AS actual,
             if(perishable = 1, 1.25, 1) AS weight
      FROM panel LEFT JOIN products USING (item_nbr))
WHERE {_VALID_PAIR_CONDITION} GROUP BY store_nbr
"""
