"""DuckDB reference queries for the results of the sales streams after all input is processed."""

from shelfcast.plans.ingest_sql import PARSED_LINE_CTES
from shelfcast.plans.inputs_sql import ACTIVITY_CTES, VALID_SALES_CTES

STREAM_SALES_INGEST = f"""
WITH {PARSED_LINE_CTES}
SELECT file_name, count(*) FILTER (status = 'valid') AS valid_lines,
       count(*) FILTER (status = 'rejected') AS rejected_lines,
       count(*) FILTER (status = 'skipped') AS skipped_lines,
       coalesce(sum(TRY_CAST(f[5] AS DOUBLE)) FILTER (status = 'valid'), 0) AS total_sales
FROM lines GROUP BY file_name
"""

STREAM_CLUSTER_DAILY_TOTALS = f"""
WITH {VALID_SALES_CTES}
SELECT cluster, date, count(*) AS n_rows, sum(unit_sales) AS total_sales,
       coalesce(sum(unit_sales) FILTER (onpromotion), 0) AS promo_sales
FROM kept JOIN stores USING (store_nbr) WHERE cluster IS NOT NULL GROUP BY ALL
"""

STREAM_UNIT_ACTIVITY = f"""
WITH {ACTIVITY_CTES}
SELECT unit_id, sale_dates, first_date, last_date,
       unit_id IN (SELECT unit_id FROM stable_units) AS is_stable
FROM activity
"""
