"""Input table schemas and helpers for reading and writing Parquet tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.settings import ColumnRoles, require
from shelfcast.sources.folders import join_path, scratch_folder

SCHEMAS = {
    "daily_sales": (
        "id BIGINT, date DATE, store_nbr BIGINT, item_nbr BIGINT, "
        "unit_sales DOUBLE, onpromotion BOOLEAN"
    ),
    "sales_export": "file_name STRING, line_no BIGINT, line STRING",
    "unit_history": "unit_id STRING, date DATE, unit_sales DOUBLE",
    "history_updates": (
        "update_id BIGINT, posted_at TIMESTAMP, unit_id STRING, date DATE, unit_sales DOUBLE"
    ),
    "forecast_log": "unit_id STRING, date DATE, model STRING, run_date DATE, prediction DOUBLE",
    "products": "item_nbr BIGINT, family STRING, class INT, perishable INT",
    "stores": "store_nbr BIGINT, city STRING, state STRING, type STRING, cluster INT",
    "store_transactions": "date DATE, store_nbr BIGINT, transactions BIGINT",
    "oil_prices": "date DATE, dcoilwtico DOUBLE",
    "holiday_events": (
        "date DATE, type STRING, locale_name STRING, description STRING, transferred BOOLEAN"
    ),
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory of them."""
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_history(
    spark: SparkSession, path: str, roles: ColumnRoles = ColumnRoles()
) -> DataFrame:
    """Read a Parquet sales history with its stored schema and select the unit, date and value columns.

    Timestamps are cast to dates, and integer or float quantities are cast to doubles.
    """
    history_df = spark.read.parquet(path)
    missing = [
        name
        for name in (roles.unit, roles.date, roles.value)
        if name not in history_df.columns
    ]
    require(not missing, f"{path} has no column {', '.join(missing)}")
    return history_df.select(
        roles.unit, F.col(roles.date).cast("date"), F.col(roles.value).cast("double")
    )


def write_table(
    rows: DataFrame, folder: str, name: str, *partition_by: str
) -> DataFrame:
    """Write ``rows`` as the Parquet table ``name`` in ``folder``, overwriting any existing data.

    Returns the table read back from storage, which truncates the lineage for downstream steps.
    """
    path = table_path(folder, name)
    rows.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_table(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize a large DataFrame as a temporary table on shared storage and delete it on exit."""
    with scratch_folder(rows.sparkSession) as folder:
        yield write_table(rows, folder, "rows", *partition_by)
