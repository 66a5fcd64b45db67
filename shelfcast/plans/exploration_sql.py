"""DuckDB reference queries for the exploration jobs."""

from shelfcast.operators.enrichment import CATEGORIES
from shelfcast.plans.inputs_sql import (
    ACTIVITY_CTES,
    HOLIDAY_CTES,
    IS_HOLIDAY,
    VALID_SALES_CTES,
    STABLE_PANEL_CTES,
    histogram_sql,
    summary_stats_sql,
)

HOLIDAY_COUNTS = """
SELECT locale_name, date, CAST(year(date) AS INT) AS year, CAST(count(*) AS INT) AS is_holiday
FROM holiday_events WHERE NOT transferred GROUP BY ALL
"""

SALES_BY_HOLIDAY_COUNT = f"""
WITH {STABLE_PANEL_CTES}, {HOLIDAY_CTES}
SELECT {IS_HOLIDAY}, {summary_stats_sql("unit_sales")}
FROM panel LEFT JOIN holidays USING (date) GROUP BY ALL
"""

HOLIDAY_UNIT_MEANS = f"""
WITH {STABLE_PANEL_CTES}, {HOLIDAY_CTES}
SELECT unit_id, {IS_HOLIDAY}, count(*) AS n_days, avg(unit_sales) AS mean_sales
FROM panel LEFT JOIN holidays USING (date) WHERE is_holiday <= 2 GROUP BY ALL
"""

HOLIDAY_MEAN_HISTOGRAMS = histogram_sql(
    f"({HOLIDAY_UNIT_MEANS})", "is_holiday", "mean_sales"
)


def _rank_groups_by_median_sql(
    dim_table: str, join_key: str, group_cols: tuple[str, ...]
) -> str:
    unpivot_sql = "UNION ALL".join(f"""
    SELECT '{name}' AS group_kind, CAST({name} AS VARCHAR) AS group_value, unit_sales
    FROM panel JOIN {dim_table} USING ({join_key}) WHERE {name} IS NOT NULL
    """ for name in group_cols)
    return f"""
WITH {STABLE_PANEL_CTES},
members AS ({unpivot_sql})
SELECT group_kind, group_value,
       CAST(row_number() OVER by_median AS INT) AS position, * EXCLUDE (group_kind, group_value)
FROM (SELECT group_kind, group_value, {summary_stats_sql("unit_sales")} FROM members GROUP BY ALL)
WINDOW by_median AS (PARTITION BY group_kind ORDER BY round(p50, 6), group_value)
"""


PRODUCT_GROUPS_BY_MEDIAN = _rank_groups_by_median_sql(
    "products", "item_nbr", ("family", "class")
)

STORE_GROUPS_BY_MEDIAN = _rank_groups_by_median_sql(
    "stores", "store_nbr", ("state", "cluster")
)

CATEGORY_CARDINALITIES = f"WITH {ACTIVITY_CTES}" + "UNION ALL".join(f"""
SELECT '{name}' AS category, count(DISTINCT {name}) AS n_values,
       count(*) - count({name}) AS units_without_value
FROM stable_units LEFT JOIN products USING (item_nbr) JOIN stores USING (store_nbr)
""" for name in CATEGORIES)

SALES_BY_PROMOTION = f"""
WITH {ACTIVITY_CTES}
SELECT CAST(onpromotion IS TRUE AS INT) AS onpromotion, {summary_stats_sql("unit_sales")}
FROM stable GROUP BY ALL
"""

PROMOTION_LIFT_BY_ITEM = f"""
WITH {VALID_SALES_CTES},
days AS (
    SELECT item_nbr, store_nbr, date, sum(unit_sales) AS sales, bool_or(onpromotion IS TRUE) AS promoted
    FROM kept GROUP BY ALL
)
SELECT item_nbr, family,
       count(*) FILTER (promoted) AS promo_days, count(*) FILTER (NOT promoted) AS plain_days,
       avg(sales) FILTER (promoted) AS promo_mean, avg(sales) FILTER (NOT promoted) AS plain_mean,
       promo_mean / nullif(plain_mean, 0) AS lift
FROM days LEFT JOIN products USING (item_nbr) GROUP BY item_nbr, family
"""

OIL_SALES_CORRELATION = f"""
WITH {STABLE_PANEL_CTES},
totals AS (SELECT date, sum(unit_sales) AS total FROM panel JOIN stores USING (store_nbr) GROUP BY date)
SELECT count(*) AS n_dates,
       if(min(total) < max(total) AND min(dcoilwtico) < max(dcoilwtico), corr(total, dcoilwtico), NULL)
           AS correlation
FROM totals JOIN oil_prices USING (date) WHERE isfinite(dcoilwtico)
"""

TRAFFIC_CTES = """
traffic AS (
    SELECT *, transactions / nullif(lag(transactions) OVER by_date, 0) AS transactions_change
    FROM (SELECT DISTINCT * FROM store_transactions)
    WINDOW by_date AS (PARTITION BY store_nbr ORDER BY date)
)"""

TRANSACTIONS_CHANGE = f"""
WITH {TRAFFIC_CTES}
SELECT store_nbr, date, transactions_change FROM traffic SEMI JOIN daily_sales USING (store_nbr)
"""

DAILY_TOTALS_WITH_HOLIDAYS = f"""
WITH {VALID_SALES_CTES}, {HOLIDAY_CTES}
SELECT date, sum(unit_sales) AS total_sales, {IS_HOLIDAY}
FROM kept LEFT JOIN holidays USING (date) GROUP BY ALL
"""

MONTHLY_TOTALS = f"""
WITH {VALID_SALES_CTES}
SELECT CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
       sum(unit_sales) AS total_sales
FROM kept GROUP BY ALL
"""
