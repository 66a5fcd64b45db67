"""SpotSigs document fingerprints (Theobald, Siddharth and Paepcke, 2008), using only built-in functions.

A spot signature is a stopword, the *anchor*, plus a chain of the content words that follow it. Stopwords
occur mostly in prose, so menus, lists and other boilerplate contribute little to a fingerprint.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import linking
from shelfcast.llm.cluster import store
from shelfcast.llm.texts import DOC_KEY_COLUMNS
from shelfcast.operators.joins import lookup_join
from shelfcast.settings import require
from shelfcast.sources.folders import scratch_folder

# Articles, auxiliary verbs, conjunctions and prepositions of English, German, French and Spanish.
COMMON_WORDS = tuple("""
    a an the this that it is are was were be has have will can and or of to in for on with as at by from
    der die das den dem des ein eine ist sind war hat wird und oder nicht sich von zu mit für auf im als
    le la les un une du il elle est sont ont et ou que qui ne pas de en dans pour sur au avec par
    el los las una lo es son está ha se su y o no del al por para con como
    """.split())
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpotSigs:
    """Signature settings: take every ``distance``-th content word after an anchor, ``chain`` words in total."""

    anchors: tuple[str, ...] = COMMON_WORDS
    chain: int = 3
    distance: int = 1

    def __post_init__(self) -> None:
        require(
            min(len(self.anchors), self.chain, self.distance) >= 1,
            "a signature needs anchor and chain",
        )


def spot_signatures(text: Column, settings: SpotSigs = SpotSigs()) -> Column:
    """Compute a text's fingerprint: a sorted, non-empty array of its distinct signature hashes.

    Case and punctuation are ignored, and chains are truncated at the end of the text. If a text has no
    stopwords, every word is an anchor. A text with no words is hashed whole, with null treated as empty.
    """

    def is_stopword(word: Column) -> Column:
        return word.isin(*settings.anchors)

    def hash_signature(anchor: Column, content_words: Column, start: Column) -> Column:
        offsets = range(
            settings.distance - 1, settings.chain * settings.distance, settings.distance
        )
        return F.xxhash64(
            anchor, *(F.get(content_words, start + offset) for offset in offsets)
        )

    def extract_signatures(words: Column) -> Column:
        def hash_chains(anchor_positions: Column, content_words: Column) -> Column:
            # An anchor's position minus the number of preceding anchors is the number of preceding content words.
            anchored = F.transform(
                anchor_positions,
                lambda position, i: hash_signature(
                    words[position], content_words, position - i
                ),
            )
            fallback = F.transform(
                words, lambda word, i: hash_signature(word, words, i + 1)
            )
            return F.when(F.size(anchor_positions) > 0, anchored).when(
                F.size(words) > 0, fallback
            )

        nullable_positions = F.transform(
            words, lambda word, position: F.when(is_stopword(word), position)
        )
        return _bind_once(
            hash_chains,
            F.array_compact(nullable_positions),
            F.filter(words, lambda word: ~is_stopword(word)),
        )

    text = F.coalesce(text, F.lit(""))
    hashes = _bind_once(
        extract_signatures, F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
    )
    return F.sort_array(F.array_distinct(F.coalesce(hashes, F.array(F.xxhash64(text)))))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal hashes."""
    return F.lower(
        F.array_join(F.transform(fingerprint, lambda signature: F.hex(signature)), " ")
    )


def likeness(one: Column, other: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if their size ratio is below ``threshold``."""
    min_size = F.least(F.size(one), F.size(other))
    max_size = F.greatest(F.size(one), F.size(other))
    jaccard = _bind_once(
        lambda overlap: overlap / (min_size + max_size - overlap),
        F.size(F.array_intersect(one, other)),
    )
    return F.when(
        min_size >= (threshold - linking.TOLERANCE) * max_size, jaccard
    ).otherwise(0.0)


def cluster_similar_documents(
    docs: DataFrame, threshold: float = 0.8, settings: SpotSigs = SpotSigs()
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``class_id`` and ``is_first`` for each row.

    Clusters are the exact connected components of pairs whose ``likeness`` meets the threshold. Candidates
    come from prefix filtering: signatures are sorted by ascending corpus frequency, and a text is indexed
    under them only until too few remain to reach the threshold. Within each posting list, texts are
    partitioned by fingerprint length, and only partitions that can still match are compared.
    ``class_id`` is the smallest id in the cluster, and is null only if all its ids are null.
    """
    require(0 < threshold <= 1, "the threshold is a similarity above 0")
    with scratch_folder(docs.sparkSession) as folder:
        fingerprint = spot_signatures(F.col("text"), settings).alias("content")
        texts = store(
            linking.distinct_texts(docs).select(
                *DOC_KEY_COLUMNS, "digest", fingerprint
            ),
            folder,
        )
        signature_sets = texts.select(
            F.struct(*DOC_KEY_COLUMNS).alias("node"), "content"
        )

        postings = signature_sets.select(
            "node",
            F.size("content").alias("size"),
            F.explode("content").alias("bucket"),
        )
        frequencies = store(
            postings.groupBy("bucket").count().where(F.col("count") > 1), folder
        )
        rarest_first = F.sort_array(F.collect_list(F.struct("count", "bucket")))[
            "bucket"
        ].alias("shared")
        shared_signatures = (
            lookup_join(postings, frequencies, ["bucket"], "inner")
            .groupBy("node", "size")
            .agg(rarest_first)
        )
        min_overlap = F.ceil(F.col("size") * (threshold - linking.TOLERANCE))
        shared_signatures = shared_signatures.withColumn("n", F.size("shared"))
        prefix = F.slice(
            "shared", 1, F.greatest(F.col("n") - min_overlap + 1, F.lit(0)).cast("int")
        )
        prefix_index = shared_signatures.select(
            "*", F.posexplode(prefix).alias("passed", "bucket")
        )
        max_match_size = linking.reach(
            F.col("size"), F.col("n") - F.col("passed"), threshold
        ).alias("reach")
        members = store(
            prefix_index.select("bucket", "node", "size", max_match_size), folder
        )
        # Edits remove shared signatures, so the text with the largest reach is likely the original.
        members = members.withColumn("centrality", F.col("reach"))

        roots = linking.cluster_candidates(
            members,
            signature_sets,
            partial(likeness, threshold=threshold),
            threshold,
            folder,
        )
        return linking.assign_document_clusters(
            docs, linking.assign_text_clusters(texts, roots)
        )


def _bind_once(func: Callable[..., Column], *values: Column) -> Column:
    """Apply ``func`` to values evaluated once per row. Inside a lambda they would be evaluated per element."""
    names = [f"value{i}" for i in range(len(values))]
    bindings = F.struct(*(value.alias(name) for value, name in zip(values, names)))
    return F.transform(
        F.array(bindings), lambda row: func(*(row[name] for name in names))
    )[0]
