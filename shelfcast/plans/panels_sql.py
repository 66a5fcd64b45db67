"""DuckDB reference queries for the panel jobs."""

from shelfcast.plans.exploration_sql import TRAFFIC_CTES
from shelfcast.plans.inputs_sql import (
    FULL_PANEL_CTES,
    HISTORY_PANEL_CTES,
    HISTORY_CTES,
    HOLIDAY_CTES,
    IS_HOLIDAY,
    VALID_SALES_CTES,
    STABLE_PANEL_CTES,
)

UNIT_DAILY_SALES = f"WITH {HISTORY_CTES} SELECT unit_id, date, unit_sales FROM history"

DENSIFY_PANEL = f"WITH {HISTORY_PANEL_CTES} SELECT * FROM panel"

PROMOTION_PANEL = (
    f"WITH {FULL_PANEL_CTES} SELECT unit_id, date, unit_sales, onpromotion FROM panel"
)

WEEKLY_UNIT_PANEL = f"""
WITH {VALID_SALES_CTES},
dated AS (SELECT *, CAST(date_trunc('week', date) AS DATE) AS week_start FROM kept)
SELECT unit_id, week_start, coalesce(sum(unit_sales), 0) AS unit_sales,
       CAST(count(DISTINCT date) AS INT) AS sale_dates
FROM (SELECT unit_id, unnest((SELECT list(DISTINCT week_start) FROM dated)) AS week_start
      FROM (SELECT DISTINCT unit_id FROM dated))
LEFT JOIN dated USING (unit_id, week_start) GROUP BY ALL
"""

BUILD_ENRICHED_PANEL = f"""
WITH {STABLE_PANEL_CTES}, {HOLIDAY_CTES}
SELECT unit_id, date, item_nbr, store_nbr, unit_sales, {IS_HOLIDAY},
       family, class, city, state, type, cluster
FROM panel LEFT JOIN holidays USING (date) LEFT JOIN products USING (item_nbr)
JOIN stores USING (store_nbr)
"""

SLICE_PANEL = f"""
WITH {STABLE_PANEL_CTES}
SELECT unit_id, cluster, date, unit_sales
FROM panel JOIN stores USING (store_nbr) WHERE cluster IS NOT NULL AND date < DATE '2016-08-15'
"""

SALES_WITH_STORE_TRAFFIC = f"""
WITH {VALID_SALES_CTES}, {TRAFFIC_CTES}
SELECT item_nbr, store_nbr, date, sum(unit_sales) AS unit_sales, transactions, transactions_change
FROM kept LEFT JOIN traffic USING (store_nbr, date) GROUP BY ALL
"""

BUILD_STORE_CALENDAR = """
WITH dates AS (
    SELECT date FROM daily_sales
    UNION SELECT date + unnest([1, 2, 3, 4, 5, 6, 7]) FROM (FROM daily_sales ORDER BY date DESC LIMIT 1)
),
days AS (SELECT store_nbr, unnest((SELECT list(date) FROM dates)) AS date FROM stores),
applying AS (
    SELECT store_nbr, date AS held, events.type,
           events.type IN ('Holiday', 'Transfer', 'Additional', 'Bridge') AS is_off
    FROM stores JOIN holiday_events events ON NOT transferred AND locale_name IN (city, state, 'Orvandel')
)
SELECT store_nbr, date,
       count(*) FILTER (is_off AND held = date) > 0 AS is_day_off,
       count(*) FILTER (type = 'Event' AND held = date) > 0 AS is_event,
       NOT is_day_off AND (isodow(date) <= 5 OR count(*) FILTER (type = 'Work Day' AND held = date) > 0)
           AS is_workday,
       CAST(min(held - date) FILTER (is_off AND held >= date) AS INT) AS days_to_day_off,
       CAST(min(date - held) FILTER (is_off AND held <= date) AS INT) AS days_since_day_off,
       CAST(list_min([n FOR n IN range(17) IF day(date - n::INT) = 15 OR day(date - n::INT + 1) = 1]) AS INT)
           AS days_since_payday
FROM days LEFT JOIN applying USING (store_nbr) GROUP BY store_nbr, date
"""
