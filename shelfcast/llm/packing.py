"""Pack tokenised documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence length. Segments are randomly assigned to groups of
bounded size, and each group is packed independently. Groups have the same length distribution as the corpus,
so this is nearly as efficient as global packing. Token ids are stored as little-endian uint32 values.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import segment_indices
from shelfcast.llm.bpe import CHUNK_BYTES, BytePairCodec
from shelfcast.llm.cluster import prepare_workers
from shelfcast.llm.texts import unflatten_bytes, chunks, valid_utf8_text
from shelfcast.settings import require
from shelfcast.sources.folders import checkpoint

SEQUENCE_LENGTH = 2048
SEGMENT_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
)
TIE_BREAKERS = ("doc_id", "start", "lot")


def tokenize_and_split(
    docs: DataFrame, codec: BytePairCodec, eos_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split the ids into full-length segments and a remainder.

    Each segment has ``doc_id``, its ``start`` in the document, its ``length``, the document's ``doc_tokens``
    and its ``ids``. A null or empty text yields only ``eos_id``. Every row is treated as a separate document.
    """
    require(capacity >= 1, "a sequence holds at least one token")
    prepare_workers(docs.sparkSession)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, CHUNK_BYTES):
            ids, offsets = codec.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            token_counts = np.diff(offsets) + 1
            doc_idx, segment_idx = segment_indices(
                (token_counts + capacity - 1) // capacity
            )
            starts = segment_idx * capacity
            bounds = np.append(offsets[doc_idx] + doc_idx + starts, len(ids))
            columns = {
                "start": starts,
                "length": np.diff(bounds),
                "doc_tokens": token_counts[doc_idx],
            }
            id_bytes = unflatten_bytes(ids, 4 * bounds).cast(pa.binary())
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"].take(doc_idx), **columns, "ids": id_bytes}
            )

    return docs.select(
        F.col("doc_id").cast("long"), valid_utf8_text().alias("text")
    ).mapInArrow(tokenize_batches, SEGMENT_SCHEMA)


def pack_segments(
    segments: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    group_size: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Assign each segment a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Segments need ``doc_id``, ``start`` and a ``length`` of at most ``capacity``. Other columns are passed
    through, so drop ``ids`` first if only the packing plan is needed. Each group has about ``group_size``
    segments, regardless of document length or duplicate rows. Segments of equal length are placed in
    order of id and start. Sequence ids are unique but not consecutive.
    """
    require(group_size >= 1, "a group has at least one piece")
    prepare_workers(segments.sparkSession)
    random_key = F.xxhash64(F.lit(seed), F.monotonically_increasing_id()).alias("lot")
    randomized = checkpoint(
        segments.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"), random_key
        )
    )
    num_groups = max(math.ceil(randomized.count() / group_size), 1)
    schema = (
        StructType([randomized.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )

    def pack_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [("length", "descending"), *((name, "ascending") for name in TIE_BREAKERS)]
        )
        bins, offsets = first_fit(rows["length"].to_pylist(), capacity)
        return pa.table(
            [rows["piece"], bins * num_groups + rows["group"][0].as_py(), offsets],
            schema.names,
        )

    with_sort_keys = randomized.select(
        "*", "piece.length", "piece.doc_id", "piece.start"
    )
    grouped = with_sort_keys.withColumn(
        "group", F.pmod("lot", F.lit(num_groups))
    ).groupBy("group")
    return grouped.applyInArrow(pack_group, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int = 0, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with its ``n_tokens``, ordered segment ``lengths`` and ``ids``.

    The ids are padded to ``capacity`` unless the token count is already a power of two.
    """
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_segments
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, segment_ids: F.concat(acc, segment_ids)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    ids = F.rpad(ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.length").alias("lengths"),
        ids.alias("ids"),
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place each item in the first bin with enough free space, and return the bin indices and offsets.

    Bins are the leaves of a tournament tree in which each node stores the maximum free space in its subtree,
    so placing an item takes logarithmic time.
    """
    require(
        all(length is not None and 0 <= length <= capacity for length in lengths),
        "a piece must fit a sequence",
    )
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins = []
    offsets = []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return np.array(bins, np.int64), np.array(offsets, np.int64)
