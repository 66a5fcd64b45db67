"""DuckDB reference queries for the results of the history streams after all input is processed."""

from shelfcast.plans.inputs_sql import (
    ERROR_METRICS,
    HISTORY_PANEL_CTES,
    HISTORY_CTES,
    FORECAST_ACTUAL_CTES,
    rolling_sql,
)
from shelfcast.plans.maintenance_sql import (
    ROLLING_MEAN_COLUMNS,
    SHORT_LAG_COLUMNS,
    LATEST_UPDATE_CTES,
)

STREAM_UNIT_DAILY_SALES = f"""
WITH {HISTORY_CTES} SELECT unit_id, date, unit_sales, n_rows FROM history
"""

STREAM_LATEST_FEATURES = f"""
WITH {HISTORY_PANEL_CTES}
SELECT *, {SHORT_LAG_COLUMNS}, {ROLLING_MEAN_COLUMNS},
       {rolling_sql("avg(CAST(unit_sales <> 0 AS INT))", 21)} AS unit_sales_roll_nonzero_prop_w21
FROM panel QUALIFY date = max(date) OVER ()
"""

STREAM_HISTORY_UPSERTS = f"""
WITH {LATEST_UPDATE_CTES}
SELECT unit_id, date, update_id, if(isfinite(unit_sales), unit_sales, NULL) AS unit_sales,
       isfinite(winners.unit_sales) IS NOT TRUE AS withdrawn
FROM winners
"""

STREAM_FORECAST_ERRORS = f"WITH {FORECAST_ACTUAL_CTES} SELECT model, run_date, {ERROR_METRICS} FROM pairs GROUP BY ALL"
