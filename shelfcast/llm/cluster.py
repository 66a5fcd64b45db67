"""Cluster utilities for shipping code to executors and checkpointing intermediate results."""

import io
import math
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.folders import (
    join_path,
    resolve_output_folder,
    eager_shuffle_cleanup,
    write_bytes,
)

CODE_ARCHIVE_NAME = "shelfcast-code.zip"
BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000

# Approximate number of records a task holds in memory, at up to 80 bytes each.
RECORDS_PER_TASK = 2**19

# A single row can be several megabytes, so check page sizes after every row and keep row groups small.
INTERMEDIATE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
    "parquet.column.statistics.enabled#block": True,
    "parquet.block.size": 4 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and limit the size of their Arrow input batches.

    A package already submitted as an archive is not shipped again, and a configured batch size is kept.
    """
    if spark.conf.get(BATCH_SIZE, None) is None:
        spark.conf.set(BATCH_SIZE, BATCH_BYTES)
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or any(
        name.endswith(CODE_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                str(source_file.relative_to(package_dir.parent)),
                source_file.read_bytes(),
            )
    archive_path = join_path(resolve_output_folder(spark), CODE_ARCHIVE_NAME)
    write_bytes(spark, archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)


def store(df: DataFrame, folder: str) -> DataFrame:
    """Checkpoint a DataFrame as a new Parquet table in a shared folder and read it back.

    This truncates the lineage, so losing an executor does not recompute earlier steps, and the step's
    shuffle files are released immediately.
    """
    spark = df.sparkSession
    path = join_path(folder, uuid.uuid4().hex)
    with eager_shuffle_cleanup(spark):
        df.write.options(**INTERMEDIATE_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bucket_count(spark: SparkSession, num_records: int, records_per_task: int) -> int:
    """Return a bucket count large enough for each bucket to fit in a task.

    Uses at least one bucket per shuffle partition, unless that would make the buckets too small.
    """
    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        32 * num_records // records_per_task,
    )
    return max(math.ceil(num_records / records_per_task), num_partitions, 1)
