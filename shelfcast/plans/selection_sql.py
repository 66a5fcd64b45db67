"""DuckDB reference queries for the selection jobs."""

from shelfcast.plans.inputs_sql import ACTIVITY_CTES, VALID_SALES_CTES, histogram_sql

SALE_GAPS = f"""
WITH {VALID_SALES_CTES}
SELECT id, unit_id, date, lag(date) OVER (PARTITION BY unit_id ORDER BY date, id) AS previous_sell,
       CAST(date - previous_sell AS INT) AS date_delta
FROM kept
"""

UNIT_ACTIVITY = f"""
WITH {ACTIVITY_CTES}
SELECT unit_id, sale_dates, first_date, last_date, mean_gap, gap_variance, presence, recency_days
FROM activity
"""

UNIT_ACTIVITY_HISTOGRAMS = f"""
WITH {ACTIVITY_CTES},
measures AS (
    SELECT 'mean_gap' AS measure, mean_gap AS value FROM activity
    WHERE mean_gap < (SELECT quantile_cont(mean_gap, 0.95) FROM activity)
    UNION ALL
    SELECT 'presence', presence FROM activity
    UNION ALL
    SELECT 'recency_days', recency_days FROM activity
    WHERE recency_days < (SELECT quantile_cont(recency_days, 0.95) FROM activity)
)
{histogram_sql("measures", "measure", "value")}
"""

SELECTION_FUNNEL = f"WITH {ACTIVITY_CTES}" + "UNION ALL".join(
    f"""
SELECT '{criterion}' AS criterion, count(*) FILTER ({condition}) AS n_units,
       count(*) FILTER ({condition}) / nullif(count(*), 0) AS unit_share,
       coalesce(sum(total_sales) FILTER ({condition}), 0) / nullif(sum(total_sales), 0) AS sales_share
FROM activity
"""
    for criterion, condition in {
        "all": "true",
        "frequent": "mean_gap <= 2",
        "complete": "presence > 0.9",
        "active": "recency_days < 91",
        "stable": "mean_gap <= 2 AND presence > 0.9 AND recency_days < 91",
    }.items()
)

SELECT_STABLE_SALES = f"""
WITH {ACTIVITY_CTES}
SELECT id, unit_id, date, store_nbr, item_nbr, unit_sales, onpromotion FROM stable
"""

CLUSTER_UNIT_COUNTS = f"""
WITH {ACTIVITY_CTES}
SELECT cluster, count(*) AS n_units
FROM stable_units JOIN stores USING (store_nbr) WHERE cluster IS NOT NULL GROUP BY cluster
"""
