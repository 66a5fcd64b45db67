"""DuckDB reference query for the only forecast that does not require a fitted model."""

from shelfcast.plans.inputs_sql import ACTIVITY_CTES

FORECAST_SLOW_UNITS = f"""
WITH {ACTIVITY_CTES},
slow AS (
    SELECT unit_id FROM activity WHERE recency_days < 91 AND presence <= 0.9
       AND (SELECT count(DISTINCT date) FROM kept WHERE date >= first_date)
           / (SELECT count(DISTINCT date) FROM kept) > 0.9
),
dated AS (
    SELECT *, CAST(newest - 6 - CAST((newest - date) // 7 * 7 AS INT) AS DATE) AS week_start
    FROM (SELECT *, max(date) OVER () AS newest FROM kept)
),
weeks AS (SELECT week_start, 0 AS idle FROM dated UNION SELECT newest + 1, NULL FROM dated),
panel AS (
    SELECT unit_id, week_start, coalesce(total, idle) AS actual,
           row_number() OVER (PARTITION BY unit_id ORDER BY week_start) AS week
    FROM (SELECT unit_id, unnest((SELECT list(weeks) FROM weeks), recursive := true) FROM slow)
    LEFT JOIN (SELECT unit_id, week_start, sum(unit_sales) AS total FROM dated GROUP BY ALL)
        USING (unit_id, week_start)
)
SELECT unit_id, week_start, actual,
       coalesce(sum(actual * 0.9 ** -week) OVER past / sum(0.9 ** -week) OVER past, 0) AS prediction
FROM panel WINDOW past AS (PARTITION BY unit_id ORDER BY week ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING)
QUALIFY week_start >= DATE '2016-08-15' OR actual IS NULL
"""
