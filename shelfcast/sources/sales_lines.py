"""Read, parse and validate the lines of raw sales CSV files."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.ranking import number_across_parts
from shelfcast.sources.tables import temporary_table

# Name, data type and validation regex of each field, in file order. Values are not unquoted or trimmed.
FIELDS = (
    ("id", "STRING", r"[^,]*"),
    ("date", "DATE", r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    ("store_nbr", "BIGINT", r"[0-9]{1,18}"),
    ("item_nbr", "BIGINT", r"[0-9]{1,18}"),
    ("unit_sales", "DOUBLE", r"(?:-?[0-9]+(?:\.[0-9]+)?)?"),
    ("onpromotion", "BOOLEAN", r"(?:True|False)?"),
)
HEADER = ",".join(name for name, _, _ in FIELDS)
LINE_PATTERN = r"\A" + ",".join(pattern for _, _, pattern in FIELDS) + r"\z"

VALID = "valid"
REJECTED = "rejected"
SKIPPED = "skipped"


@contextmanager
def numbered_lines(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield text files as rows of ``file_name``, ``line_no`` (1-based) and ``line``, valid until exit.

    Large files are read as multiple input splits. Spark recomputes the splits on every scan, so
    the lines are materialized before the rows in each split are counted.
    """
    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("order"),
        F.col("value").alias("line"),
    )
    with temporary_table(lines_df) as materialized_df:
        numbered_df = number_across_parts(materialized_df, ["file"], "part", ["order"])
        yield numbered_df.select(
            "file_name", F.col("position").alias("line_no"), "line"
        )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Validate each line and add a ``status``. Valid lines get typed columns; rejected ones keep raw text.

    Headers and empty lines are marked as skipped. The ``id`` field is dropped because it is only
    meaningful within its own file.
    """
    line, status = F.col("line"), F.col("status")
    # Convert empty fields to null before casting: they are common, and each failed cast costs an exception.
    typed_columns = {
        name: F.nullif(F.get("_fields", index), F.lit("")).try_cast(data_type)
        for index, (name, data_type, _) in enumerate(FIELDS)
        if name != "id"
    }
    status_expr = (
        F.when(line.isin("", HEADER), SKIPPED)
        .when(line.rlike(LINE_PATTERN) & typed_columns["date"].isNotNull(), VALID)
        .otherwise(REJECTED)
    )
    return (
        lines_df.withColumn("_fields", F.split(line, ",", len(FIELDS)))
        .withColumn("status", status_expr)
        .select(
            "file_name",
            "line_no",
            *(
                F.when(status == VALID, column).alias(name)
                for name, column in typed_columns.items()
            ),
            F.when(status == REJECTED, line).alias("line"),
            status,
        )
    )


def filter_valid_sales(parsed_df: DataFrame) -> DataFrame:
    """Return the typed sales rows that passed validation."""
    return parsed_df.where(F.col("status") == VALID).drop("line", "status")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their file name and line number."""
    return parsed_df.where(F.col("status") == REJECTED).select(
        "file_name", "line_no", "line"
    )


def summarize_files(parsed_df: DataFrame) -> DataFrame:
    """Return each file's line counts by status and the total sales of its valid lines."""
    counts = (
        F.count_if(F.col("status") == s).alias(f"{s}_lines")
        for s in (VALID, REJECTED, SKIPPED)
    )
    total_sales = F.coalesce(F.sum("unit_sales"), F.lit(0.0))
    return parsed_df.groupBy("file_name").agg(*counts, total_sales.alias("total_sales"))
