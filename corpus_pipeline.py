"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage
except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.jobs import train_toxicity_chain, build_training_segments
from shelfcast.llm.language import fit_language_model
from shelfcast.llm.minhash import drop_near_duplicates
from shelfcast.llm.packing import pack_segments
from shelfcast.llm.recompression import drop_repeated_passages
from shelfcast.llm.tables import read_corpus_table
from shelfcast.sources.folders import resolve_output_folder
from shelfcast.sources.tables import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' labels and drop texts in unrecognised languages."""
    return fit_language_model(docs).keep_recognised(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop all documents predicted toxic."""
    return train_toxicity_chain(docs, sf_dir).keep_clean(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document, and drop texts left empty."""
    return drop_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents, returning each segment's token ids and position in its sequence."""
    return pack_segments(
        build_training_segments(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table, writing each result to ``output_dir`` and reading it back."""
    output_folder = resolve_output_folder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_folder, stage_name)
    return docs
