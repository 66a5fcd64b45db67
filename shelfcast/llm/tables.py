"""Readers for the corpus tables and tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfcast.settings import require
from shelfcast.sources.folders import join_path, read_text
from shelfcast.sources.tables import table_path

TOKENIZER_SETTING = "TOKENIZER_DIR"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tokenizer(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """Read a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    The folder is a URI or a local path on the machine that submits the job. Executors do not need the file.
    """
    folder = folder or os.environ.get(TOKENIZER_SETTING)
    require(
        bool(folder),
        f"give the folder of the tokenizer files, or set {TOKENIZER_SETTING}",
    )
    path = join_path(folder, name)
    return (
        read_text(spark, path)
        if "://" in path
        else Path(path).read_text(encoding="utf-8")
    )
