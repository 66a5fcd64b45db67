"""DuckDB reference query for the sales ingestion job."""

PARSED_LINE_CTES = r"""
lines AS (
    SELECT file_name, line_no, string_split(line, ',') AS f,
           CASE WHEN line IN ('', 'id,date,store_nbr,item_nbr,unit_sales,onpromotion') THEN 'skipped'
                WHEN len(f) = 6
                 AND regexp_full_match(f[2], '\d{4}-\d\d-\d\d') AND year(TRY_CAST(f[2] AS DATE)) > 0
                 AND regexp_full_match(f[3], '\d{1,18}') AND regexp_full_match(f[4], '\d{1,18}')
                 AND (f[5] = '' OR regexp_full_match(f[5], '-?\d+(\.\d+)?'))
                 AND f[6] IN ('True', 'False', '') THEN 'valid'
                ELSE 'rejected' END AS status
    FROM sales_export
)"""

INGEST_SALES_CSV = f"""
WITH {PARSED_LINE_CTES}
SELECT file_name, line_no, TRY_CAST(f[2] AS DATE) AS date, TRY_CAST(f[3] AS BIGINT) AS store_nbr,
       TRY_CAST(f[4] AS BIGINT) AS item_nbr, TRY_CAST(f[5] AS DOUBLE) AS unit_sales,
       nullif(f[6], '') = 'True' AS onpromotion
FROM lines WHERE status = 'valid'
"""
