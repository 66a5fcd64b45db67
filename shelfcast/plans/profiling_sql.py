"""DuckDB reference queries for the profiling jobs."""

from shelfcast.plans.inputs_sql import VALID_SALES_CTES, UNIT_ID, summary_stats_sql
from shelfcast.sources.tables import SCHEMAS

PROFILE_SALES = f"""
WITH {VALID_SALES_CTES}
SELECT (SELECT count(*) FROM daily_sales) AS raw_rows,
       (SELECT count(*) FROM daily_sales WHERE isfinite(unit_sales) IS NOT TRUE) AS missing_rows,
       (SELECT count(*) FROM daily_sales WHERE isfinite(unit_sales) AND unit_sales < 0) AS return_rows,
       (SELECT count(*)
        FROM (SELECT 1 FROM daily_sales GROUP BY item_nbr, store_nbr, date HAVING count(*) > 1)
       ) AS repeated_keys,
       count(*) AS kept_rows, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS n_dates, count(DISTINCT item_nbr) AS n_items,
       count(DISTINCT store_nbr) AS n_stores, count(DISTINCT unit_id) AS n_units,
       coalesce(sum(unit_sales), 0) AS total_sales
FROM kept
"""

KEY_MULTIPLICITY = """
SELECT rows_per_key, count(*) AS n_keys
FROM (SELECT count(*) AS rows_per_key FROM daily_sales GROUP BY item_nbr, store_nbr, date)
GROUP BY rows_per_key
"""

DESCRIBE_UNIT_SALES = f"""
SELECT {summary_stats_sql("unit_sales")} FROM daily_sales WHERE isfinite(unit_sales)
"""


def _missing_values_sql(table: str, column: str, data_type: str) -> str:
    is_missing = (
        f"{column} IS NULL OR isnan({column})"
        if data_type == "DOUBLE"
        else f"{column} IS NULL"
    )
    true_share = (
        f"avg(CAST({column} AS INT))"
        if data_type == "BOOLEAN"
        else "CAST(NULL AS DOUBLE)"
    )
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) FILTER ({is_missing}) AS missing_rows,
       avg(CAST({is_missing} AS INT)) AS missing_share, {true_share} AS true_share
FROM {table}
"""


MISSING_VALUE_SHARES = "UNION ALL".join(
    _missing_values_sql(table, *field.split())
    for table in ("daily_sales", "store_transactions", "oil_prices", "holiday_events")
    for field in SCHEMAS[table].split(",")
)

SALES_DATE_HISTOGRAM = f"""
WITH {VALID_SALES_CTES},
days AS (
    SELECT date, date - min(date) OVER () AS day, max(date) OVER () - min(date) OVER () AS span FROM kept
)
SELECT CAST(if(span = 0, 0, least(50 * day // span, 49)) AS INT) AS bin,
       count(*) AS n, min(date) AS first_date, max(date) AS last_date
FROM days GROUP BY bin
"""

SALES_PREVIEW = f"""
SELECT CAST(row_number() OVER (ORDER BY unit_id, date, id) AS INT) AS position, *
FROM (SELECT {UNIT_ID} AS unit_id, date, id, unit_sales FROM daily_sales)
QUALIFY position <= 5
"""

UNMATCHED_DIMENSION_KEYS = f"""
SELECT dimension, missing_key, count(*) AS n_rows, count(DISTINCT {UNIT_ID}) AS n_units,
       coalesce(sum(unit_sales) FILTER (isfinite(unit_sales)), 0) AS total_sales
FROM (SELECT 'item' AS dimension, item_nbr AS missing_key, *
      FROM daily_sales ANTI JOIN products USING (item_nbr)
      UNION ALL
      SELECT 'store', store_nbr, * FROM daily_sales ANTI JOIN stores USING (store_nbr))
GROUP BY ALL
"""

DESCRIBE_TRANSACTIONS = f"""
SELECT {summary_stats_sql("transactions", (25, 50, 75))},
       avg(CAST(transactions IS NULL AS INT)) AS missing_share
FROM (SELECT DISTINCT * FROM store_transactions SEMI JOIN daily_sales USING (store_nbr))
"""
