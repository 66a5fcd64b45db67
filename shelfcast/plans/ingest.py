"""Ingest raw CSV files into typed Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.profiling import column_contents
from shelfcast.sources.csv_files import read_csv
from shelfcast.sources.folders import join_path, resolve_output_folder
from shelfcast.sources.sales_lines import (
    summarize_files,
    numbered_lines,
    parse_lines,
    filter_valid_sales,
)
from shelfcast.sources.tables import SCHEMAS, read_table, write_table

SIDE_TABLES = (
    "products",
    "stores",
    "store_transactions",
    "oil_prices",
    "holiday_events",
)


def write_sales_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse the lines and write them to the ``sales_lines`` table in a single pass.

    The table is partitioned by status: ``status=valid`` holds the typed sales, and
    ``status=rejected`` holds the malformed lines with their file name, line number and raw text.
    """
    return write_table(parse_lines(lines), output_dir, "sales_lines", "status")


def ingest_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and write the exported CSV lines, and return the valid sales from the written table."""
    lines = read_table(spark, data_dir, "sales_export")
    return filter_valid_sales(
        write_sales_lines(lines, resolve_output_folder(spark, output_dir))
    )


def ingest_sales_files(
    spark: SparkSession, csv_path: str, output_dir: str, publish: bool = False
) -> DataFrame:
    """Ingest sales CSV files from disk and return a per-file summary that covers every line.

    If ``publish`` is set, also write the valid rows to ``daily_sales`` with newly generated row IDs.
    """
    with numbered_lines(spark, csv_path) as lines:
        parsed = write_sales_lines(lines, output_dir)
    if publish:
        sales = filter_valid_sales(parsed).drop("file_name", "line_no")
        write_table(
            sales.select(F.monotonically_increasing_id().alias("id"), "*"),
            output_dir,
            "daily_sales",
        )
    return summarize_files(parsed)


def ingest_tables(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    names: Sequence[str] = SIDE_TABLES,
    line_breaks: bool = True,
) -> DataFrame:
    """Load each ``<name>.csv`` with its declared schema, write it as Parquet and profile its columns.

    These files are expected to be clean, so a malformed row fails the load. If there are no multiline
    values, pass ``line_breaks=False`` so that large files can be split and read in parallel.
    """
    paths = {name: join_path(csv_dir, f"{name}.csv") for name in names}
    tables = {
        name: read_csv(spark, path, SCHEMAS[name], line_breaks)
        for name, path in paths.items()
    }
    return column_contents(
        {name: write_table(df, output_dir, name) for name, df in tables.items()}
    )
