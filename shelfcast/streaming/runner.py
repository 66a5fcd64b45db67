"""Helpers for reading file streams and running them with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.sources.folders import join_path, is_file
from shelfcast.sources.tables import SCHEMAS, table_path


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, name)
    if is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def run_available_now(writer: DataStreamWriter, table_dir: str) -> None:
    """Process all available files, then stop. The checkpoint is stored in the target table's directory."""
    checkpointed_writer = writer.option(
        "checkpointLocation", join_path(table_dir, "_checkpoint")
    )
    query = checkpointed_writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream_df: DataFrame, table_dir: str, batch_fn: Callable[[DataFrame, int], None]
) -> None:
    """Call ``run_available_now``, passing each batch's new or updated rows and its id to ``batch_fn``."""
    run_available_now(
        stream_df.writeStream.outputMode("update").foreachBatch(batch_fn), table_dir
    )
