"""Jobs that run each corpus operator on a directory of tables and report per-document results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.bpe import BytePairCodec, encode_documents
from shelfcast.llm.kd_search import KdSearchSettings, quantize, top_k
from shelfcast.llm.language import fit_language_model
from shelfcast.llm.minhash import cluster_near_duplicates
from shelfcast.llm.packing import tokenize_and_split, pack_segments
from shelfcast.llm.recompression import remove_repeated_passages
from shelfcast.llm.sharding import ShardTable, write_shards
from shelfcast.llm.suffix_dedup import remove_repeated_bytes
from shelfcast.llm.tables import read_corpus_table, read_tokenizer
from shelfcast.llm.texts import text_or_empty
from shelfcast.llm.toxicity import (
    TOXIC,
    ToxicityChain,
    fit_chain,
    labelled_sample,
    with_category_labels,
)
from shelfcast.sources.folders import resolve_output_folder

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
HELD_OUT_ONE_IN, QUERY_ONE_IN = 5, 50


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings, and return counts and a digest of the remaining bytes."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        *("doc_id", "n_bytes", "n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents and predict the language of every document.

    The holdout set is selected by a checksum of the id. Documents with a null id are always held out.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    checksum = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0))
    is_held_out = checksum % HELD_OUT_ONE_IN == 0
    model = fit_language_model(docs.where(~is_held_out))
    return model.identify(docs).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every text, and return the token count and digests of the ids and decoded bytes."""
    codec = BytePairCodec.from_ranks(
        read_tokenizer(spark, MULTILINGUAL_RANKS, tokenizer_dir)
    )
    return encode_documents(
        _read_documents(spark, data_dir), codec, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Fit the toxicity chain on the labelled documents and return probabilities for every document."""
    docs = _read_documents(spark, data_dir)
    scored_df = train_toxicity_chain(docs, data_dir).score(docs)
    return scored_df.drop("text").withColumn(
        "is_toxic", F.col(f"p_{TOXIC}") >= threshold
    )


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams found in an earlier document, and return counts and a digest of the rest."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shard_table: ShardTable = ShardTable(),
) -> DataFrame:
    """Write the documents to shards (64 by default) and read back each document's shard, slot and size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded_df = write_shards(
        docs, resolve_output_folder(spark, output_dir), shard_table
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return sharded_df.select("doc_id", "shard", "slot", n_bytes.alias("n_bytes"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose TF-IDF-weighted five-word shingles have a similarity of at least 0.8."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, settings: KdSearchSettings = KdSearchSettings()
) -> DataFrame:
    """Find the top five neighbours by quantised dot product for each embedding whose id is divisible by 50."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_k(
        vectors_df.where(F.col("vec_id") % QUERY_ONE_IN == 0), vectors_df, settings
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each segment's position and checksum."""
    segments_df = build_training_segments(
        _read_documents(spark, data_dir), tokenizer_dir
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_segments(
        segments_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def train_toxicity_chain(docs: DataFrame, data_dir: str) -> ToxicityChain:
    """Fit the toxicity classifier chain on the documents that appear in the ``labels`` table."""
    labels_df = read_corpus_table(docs.sparkSession, data_dir, "labels").select(
        "doc_id", TOXIC
    )
    return fit_chain(with_category_labels(labelled_sample(docs, labels_df)))


def build_training_segments(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode the documents with the training tokenizer and split them into segments for packing."""
    codec = BytePairCodec.from_json(
        read_tokenizer(docs.sparkSession, TRAINING_TOKENIZER, tokenizer_dir)
    )
    return tokenize_and_split(docs, codec, END_OF_DOCUMENT_ID)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
