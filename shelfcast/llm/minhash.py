"""Near-duplicate detection using improved consistent weighted sampling (Ioffe, 2010) over TF-IDF shingles.

A shingle is an n-gram of lowercased words. Its weight in a text is its term frequency times
1 + ln((1 + N) / (1 + df)), where N is the number of distinct texts and df is the number containing the
shingle, so exact duplicates of a page do not lower its weights. Two texts are similar if their weighted
Jaccard similarity (the sum of minimum weights over the sum of maximum weights) reaches the threshold.

Near duplicates do count as distinct texts, so the more of them a page has, the less their shared shingles
weigh relative to their edits. Each text is therefore also sampled with raw term frequencies as weights.
Texts that are similar under either weighting are linked, regardless of cluster size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import linking
from shelfcast.llm.arrays import (
    RangeHasher,
    combine,
    segment_indices,
    mix_hash,
    is_run_start,
    argsort_columns,
)
from shelfcast.llm.cluster import RECORDS_PER_TASK, store
from shelfcast.llm.repeats import ChunkIndex, Occurrences, find_repeats
from shelfcast.llm.texts import DOC_KEY_COLUMNS, Words, valid_utf8_text
from shelfcast.settings import require
from shelfcast.sources.folders import scratch_folder

SKETCHES = (
    "node STRUCT<id: BIGINT, tag: BIGINT, weighting: BIGINT>, size DOUBLE, shared DOUBLE, lightest DOUBLE, "
    "centrality DOUBLE, bands ARRAY<BIGINT>, parities ARRAY<BIGINT>, content BINARY"
)

# Rough estimate for prose, used only to choose the number of buckets.
BYTES_PER_WORD = 6
# Shingles sampled per tile, small enough to fit in the CPU cache.
TILE = 128
# Size of the parity bitmap. Each bit records whether an odd number of a text's shingles hash to that slot.
PARITY_BITS = 2048

# Lookup tables that map 16 random bits to a sample from each distribution.
UNIFORM = ((np.arange(2**16) + 0.5) / 2**16).astype(np.float32)
EXPONENTIAL = -np.log(UNIFORM)
GAMMA = EXPONENTIAL + EXPONENTIAL[np.argsort(mix_hash(np.arange(2**16)))]


@dataclass(frozen=True)
class WeightedMinHash:
    """MinHash LSH settings. Two texts are candidates if all ``rows`` samples match in any of ``bands`` bands.

    The default false negative rate is one pair in 14,000 at similarity 0.8, and one in two billion at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    rows: int = 5
    seed: int = 0
    task_records: int = RECORDS_PER_TASK

    def __post_init__(self) -> None:
        require(0 < self.threshold <= 1, "the threshold is a similarity above 0")
        require(
            min(self.shingle_words, self.bands, self.rows) >= 1,
            "shingles and bands cannot be empty",
        )


def cluster_near_duplicates(
    docs: DataFrame, settings: WeightedMinHash = WeightedMinHash()
) -> DataFrame:
    """Cluster identical or similar texts and return ``doc_id``, ``class_id`` and ``is_first`` for each row.

    Clusters are connected components. ``class_id`` is the smallest id in the cluster, and is null only if
    all its ids are null. Every link is verified against the full texts. A text shorter than a shingle is
    treated as a single shingle. Null texts and texts without words match only exact duplicates.
    """
    return linking.assign_document_clusters(docs, _cluster_texts(docs, settings))


def drop_near_duplicates(
    docs: DataFrame, settings: WeightedMinHash = WeightedMinHash()
) -> DataFrame:
    """Keep one unchanged row, the one with the smallest id, per cluster of ``cluster_near_duplicates``."""
    return linking.keep_first_per_cluster(docs, _cluster_texts(docs, settings))


def weighted_minhash_samples(
    shingles: np.ndarray, weights: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Draw one sample per seed. Two sets collide with probability equal to their weighted Jaccard similarity.

    A sample is the hash of a shingle and a step. The step is the shingle's log weight quantized on a grid
    whose random spacing and phase depend only on the shingle and the seed.
    """
    seed_idx = np.arange(len(seeds))
    min_costs = np.full(len(seeds), np.inf)
    sampled = np.zeros_like(seeds)
    steps = np.zeros_like(seeds)
    log_weights = np.log(weights).astype(np.float32)
    for start in range(0, len(shingles), TILE):
        tile = slice(start, start + TILE)
        bits = mix_hash(seeds[:, None] ^ shingles[tile]).view(np.uint16)
        spacing = GAMMA.take(bits[:, 0::4])
        phase = bits[:, 1::4] * np.float32(2**-16)
        scale = EXPONENTIAL.take(bits[:, 2::4]) + EXPONENTIAL.take(bits[:, 3::4])
        step = np.floor(log_weights[tile] / spacing + phase)
        costs = np.log(scale) - spacing * (step - phase + 1)
        best = costs.argmin(axis=1)
        updated = seed_idx[costs[seed_idx, best] < min_costs]
        best = best[updated]
        min_costs[updated], sampled[updated], steps[updated] = (
            costs[updated, best],
            shingles[tile][best],
            step[updated, best],
        )
    return combine(sampled, steps, seeds)


def _cluster_texts(docs: DataFrame, settings: WeightedMinHash) -> DataFrame:
    with scratch_folder(docs.sparkSession) as folder:
        texts = store(
            linking.distinct_texts(docs).withColumn("n_bytes", F.octet_length("text")),
            folder,
        )
        n_texts, total_bytes = texts.agg(F.count("*"), F.sum("n_bytes")).first()
        sketches = find_repeats(
            texts.withColumn("text", valid_utf8_text()),
            partial(_extract_shingles, settings.shingle_words),
            partial(_compute_sketches, settings, n_texts),
            SKETCHES,
            (total_bytes or 0) // BYTES_PER_WORD,
            settings.task_records,
        )
        sketches = store(sketches, folder)
        max_match_size = linking.reach(
            F.col("size"), F.col("shared"), settings.threshold
        )
        members = sketches.select(
            F.explode("bands").alias("bucket"),
            "node",
            "size",
            max_match_size.alias("reach"),
            "centrality",
        )
        sets = sketches.withColumn(
            "outline", F.struct("size", "shared", "lightest", "parities")
        )
        similarity = F.arrow_udf(_weighted_jaccard, "double")
        roots = linking.cluster_candidates(
            members, sets, similarity, settings.threshold, folder, _jaccard_bound
        )
        edge_cols = (
            F.struct(*(f"{col}.{field}" for field in DOC_KEY_COLUMNS)).alias(col)
            for col in ("node", "root")
        )
        return linking.assign_text_clusters(
            texts,
            linking.connected_components(roots.select(*edge_cols).distinct(), folder),
        )


def _extract_shingles(
    length: int, chunk: pa.RecordBatch
) -> tuple[Occurrences, np.ndarray]:
    """Extract each text's distinct shingles, with the text index as ``place`` and term frequency as ``size``."""
    words = Words.of(pc.utf8_lower(chunk["text"]))
    word_counts = np.diff(words.offsets)
    text_idx, positions = segment_indices(
        np.maximum(word_counts - length + 1, word_counts > 0)
    )
    starts = words.offsets[text_idx] + positions
    keys = mix_hash(
        RangeHasher(words.hashes()).of(
            starts, starts + np.minimum(word_counts, length)[text_idx]
        )
    )
    keys = keys[argsort_columns(text_idx, keys)]
    run_starts = np.flatnonzero(is_run_start(text_idx, keys))
    occurrences = Occurrences(
        keys[run_starts], text_idx[run_starts], np.diff(run_starts, append=len(keys))
    )
    return occurrences, np.searchsorted(text_idx, np.arange(len(chunk) + 1))


def _compute_sketches(
    settings: WeightedMinHash, n_texts: int, shared: Occurrences, texts: ChunkIndex
) -> pa.Table:
    """Compute each text's weights and band keys for every weighting under which it shares enough to match.

    Shingles unique to one text never match, so replacing them with a single placeholder of the same total
    weight leaves all similarities unchanged.
    """

    def idf(doc_frequency: np.ndarray | int) -> np.ndarray:
        return 1 + np.log((1 + n_texts) / (1 + doc_frequency))

    order = argsort_columns(shared.place, shared.key)
    text_idx = shared.place[order]
    shingles = shared.key[order]
    term_counts = shared.size[order]
    # These arrays have one row per weighting: TF-IDF, then raw term frequency.
    weights = np.stack([term_counts * idf(shared.count[order]), term_counts])
    shared_weight = np.stack(
        [np.bincount(text_idx, row, len(texts.ids)) for row in weights], dtype=float
    )
    unique_weight = np.outer([idf(1), 1], np.diff(texts.offsets) - shared_weight[1])
    seeds = combine(
        np.arange(2 * settings.bands * settings.rows), settings.seed
    ).reshape(2, -1)
    sizes = shared_weight + unique_weight
    placeholders = combine(texts.ids, texts.tags)
    weightings, candidate_rows = np.nonzero(
        shared_weight > (settings.threshold - linking.TOLERANCE) * sizes
    )

    starts = np.searchsorted(text_idx, np.arange(len(texts.ids) + 1))
    min_weights = []
    bands = []
    parities = []
    contents = []
    for weighting, row in zip(weightings, candidate_rows):
        text_slice = slice(starts[row], starts[row + 1])
        placeholder_weight = unique_weight[weighting, row]
        text_shingles = shingles[text_slice]
        text_weights = weights[weighting, text_slice]
        contents.append(
            sizes[weighting, row].tobytes()
            + text_shingles.tobytes()
            + text_weights.tobytes()
        )
        min_weights.append(text_weights.min())
        is_odd = np.bincount(text_shingles % PARITY_BITS, minlength=PARITY_BITS) & 1
        parities.append(np.packbits(is_odd).view(np.int64))
        if placeholder_weight:
            text_shingles = np.append(text_shingles, placeholders[row])
            text_weights = np.append(text_weights, placeholder_weight)
        samples = weighted_minhash_samples(
            text_shingles, text_weights, seeds[weighting]
        )
        bands.append(samples.reshape(settings.bands, -1).sum(axis=1))
    node_fields = [texts.ids[candidate_rows], texts.tags[candidate_rows], weightings]
    return pa.table(
        {
            "node": pa.StructArray.from_arrays(
                node_fields, [*DOC_KEY_COLUMNS, "weighting"]
            ),
            "size": sizes[weightings, candidate_rows],
            "shared": shared_weight[weightings, candidate_rows],
            "lightest": pa.array(min_weights, pa.float64()),
            # Edits add rare, high-IDF shingles, so the text with the lowest total weight is likely the original.
            "centrality": -sizes[0, candidate_rows],
            "bands": pa.array(bands, pa.list_(pa.int64())),
            "parities": pa.array(parities, pa.list_(pa.int64())),
            "content": pa.array(contents, pa.binary()),
        }
    )


def _jaccard_bound(one: Column, other: Column) -> Column:
    """Return an upper bound on the weighted Jaccard similarity of two texts.

    Each differing parity bit implies at least one shingle that appears in only one of them.
    """
    word_indices = range(PARITY_BITS // 64)
    hamming_distance = sum(
        F.bit_count(one["parities"][i].bitwiseXOR(other["parities"][i]))
        for i in word_indices
    )
    max_matched_weight = (
        one["shared"]
        + other["shared"]
        - hamming_distance * F.least(one["lightest"], other["lightest"])
    )
    return max_matched_weight / (2 * (one["size"] + other["size"]) - max_matched_weight)


def _weighted_jaccard(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Compute the weighted Jaccard similarity of each pair of serialized ``content`` values.

    Each value holds the total weight, then the sorted shared shingles, then their weights.
    """

    def deserialize(content: pa.Scalar) -> tuple[float, np.ndarray, np.ndarray]:
        values = np.frombuffer(content.as_py(), float)
        shingles, weights = values[1:].reshape(2, -1)
        return values[0], shingles.view(np.int64), weights

    def score_pair(one: pa.Scalar, other: pa.Scalar) -> float:
        (size, shingles, weights), (other_size, other_shingles, other_weights) = (
            deserialize(one),
            deserialize(other),
        )
        match_idx = np.searchsorted(other_shingles[:-1], shingles)
        intersection = np.minimum(weights, other_weights[match_idx])[
            other_shingles[match_idx] == shingles
        ].sum()
        return intersection / (size + other_size - intersection)

    return pa.array(map(score_pair, ones, others), pa.float64())
