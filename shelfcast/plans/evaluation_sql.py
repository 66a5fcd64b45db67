"""DuckDB reference queries for the evaluation jobs."""

from shelfcast.plans.inputs_sql import (
    ERROR_METRICS,
    FORECAST_ACTUAL_CTES,
    WAPE,
    summary_stats_sql,
)

FORECASTS_WITH_ACTUALS = f"""
WITH {FORECAST_ACTUAL_CTES}
SELECT unit_id, date, model, run_date, actual, raw_prediction, prediction, ape FROM pairs
"""

RAW_FORECAST_METRICS = f"""
WITH {FORECAST_ACTUAL_CTES}
SELECT * EXCLUDE (undefined, apes),
       if(undefined, NULL, (apes[(n + 1) // 2] + apes[n // 2 + 1]) / 2) AS median_ape
FROM (SELECT model, {ERROR_METRICS}, bool_or(actual = 0 AND prediction = 0) AS undefined,
             list_sort(list(if(actual = 0, 'inf'::DOUBLE, abs(actual - prediction) / actual))) AS apes
      FROM raw_pairs GROUP BY model)
"""

ERROR_DISTRIBUTION = f"WITH {FORECAST_ACTUAL_CTES} SELECT model, {summary_stats_sql('ape')} FROM pairs GROUP BY model"

_MONTHLY_CTES = f"""{FORECAST_ACTUAL_CTES},
monthly AS (
    SELECT model, month, count(*) AS n, {WAPE}, median(ape) AS median_ape FROM pairs GROUP BY ALL
)"""

MONTHLY_FORECAST_ERRORS = f"WITH {_MONTHLY_CTES} SELECT * FROM monthly"

COMPARE_MODELS = f"""
WITH {_MONTHLY_CTES}
SELECT *
FROM (SELECT model, count(*) AS n, {WAPE}, avg(ape) AS mape, median(ape) AS median_ape
      FROM pairs GROUP BY model)
JOIN (SELECT model, median(wape) AS median_monthly_wape, median(median_ape) AS median_monthly_ape
      FROM monthly GROUP BY model) USING (model)
"""

FORECAST_TOTALS = f"""
WITH {FORECAST_ACTUAL_CTES}
SELECT date, model, count(*) AS n, sum(actual) AS total_actual, sum(prediction) AS total_prediction
FROM pairs GROUP BY ALL
"""

SAMPLE_UNIT_TRACES = f"""
WITH {FORECAST_ACTUAL_CTES},
drawn AS (SELECT unit_id FROM pairs GROUP BY unit_id ORDER BY md5('42' || unit_id) LIMIT 5)
SELECT unit_id, date, model, run_date, actual, prediction FROM pairs JOIN drawn USING (unit_id)
"""

BEST_MODEL_PER_UNIT = f"""
WITH {FORECAST_ACTUAL_CTES},
compared AS (
    SELECT *, min(mae) OVER unit AS lowest, CAST(count(*) OVER unit AS INT) AS n_models
    FROM (SELECT unit_id, model, {ERROR_METRICS} FROM pairs GROUP BY ALL)
    WINDOW unit AS (PARTITION BY unit_id)
)
SELECT unit_id, model, n, mae, n_models FROM compared WHERE mae - lowest <= 1e-9
QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY model) = 1
"""

WORST_FORECAST_UNITS = f"""
WITH {FORECAST_ACTUAL_CTES}
SELECT model, CAST(row_number() OVER ranking AS INT) AS position, unit_id, abs_error,
       abs_error / nullif(sum(abs_error) OVER (PARTITION BY model), 0) AS error_share, wape
FROM (SELECT model, unit_id, sum(abs(actual - prediction)) AS abs_error, {WAPE} FROM pairs GROUP BY ALL)
WINDOW ranking AS (PARTITION BY model ORDER BY round(abs_error, 6) DESC, unit_id)
QUALIFY position <= 10
"""
