"""DuckDB reference queries that fully recompute the incrementally maintained tables."""

from shelfcast.plans.inputs_sql import (
    HISTORY_CTES,
    lag_sql,
    keyed_panel_cte,
    lead_sql,
    rolling_sql,
)

LATEST_UPDATE_CTES = """
winners AS (
    FROM history_updates
    QUALIFY row_number() OVER (PARTITION BY unit_id, date ORDER BY posted_at DESC, update_id DESC) = 1
)"""

_MERGED_HISTORY_CTES = f"""{HISTORY_CTES}, {LATEST_UPDATE_CTES},
merged AS (
    SELECT unit_id, date, unit_sales, update_id FROM winners WHERE isfinite(unit_sales)
    UNION ALL
    SELECT unit_id, date, unit_sales, NULL FROM history ANTI JOIN winners USING (unit_id, date)
)"""

SHORT_LAG_COLUMNS = ", ".join(
    f"{lag_sql(offset)} AS unit_sales_lag{offset}" for offset in (1, 7, 14)
)

ROLLING_MEAN_COLUMNS = ", ".join(
    f"{rolling_sql('avg(unit_sales)', window)} AS unit_sales_roll_mean_w{window}"
    for window in (7, 14, 21)
)

MERGE_HISTORY_UPDATES = f"WITH {_MERGED_HISTORY_CTES} SELECT * FROM merged"

REFRESH_FEATURES_AFTER_UPDATES = f"""
WITH {_MERGED_HISTORY_CTES}, {keyed_panel_cte("merged")}
SELECT *, {SHORT_LAG_COLUMNS}, {lag_sql(365)} AS unit_sales_y_ago_lag365, {ROLLING_MEAN_COLUMNS},
       {lead_sql(7)} AS target_07
FROM panel
"""

UPSERT_LATEST_FORECASTS = """
SELECT unit_id, date, model, max(run_date) AS run_date, arg_max(prediction, run_date) AS prediction
FROM forecast_log WHERE isfinite(prediction) GROUP BY ALL
"""
