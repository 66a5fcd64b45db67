"""Exact substring deduplication: remove long repeated byte strings using a distributed suffix array.

A suffix array is many times larger than its text, so text that provably contains no repeat is filtered out
first. Each window of the minimum length has an *anchor* (a minimizer): the long substring with the smallest
hash. Equal windows have equal anchors, so a window whose anchor occurs only once is unique. The remaining
passages are deduplicated and then indexed in the suffix array.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    RangeHasher,
    segment_indices,
    mix_hash,
    is_run_start,
    owners,
    sizes_to_offsets,
)
from shelfcast.llm.cluster import prepare_workers, store
from shelfcast.llm.parcels import pack, unpack_records
from shelfcast.llm.repeats import ChunkIndex, Occurrences, find_repeats
from shelfcast.llm.spans import (
    SPAN_LIST_TYPE,
    TEXT_SPANS_SCHEMA,
    Spans,
    build_span_table,
    with_spans,
)
from shelfcast.llm.suffix_array import (
    BYTE_HASHES,
    LEVEL_SCHEMA,
    SuffixSorter,
    cogroup_block_messages,
    build_level_row,
    sort_partition_count,
)
from shelfcast.llm.texts import (
    DOC_KEY_COLUMNS,
    to_keyed_bytes,
    chunked_column,
    chunks,
    digest,
    flatten_bytes,
    unused_column_name,
    total_bytes,
    text_or_empty,
    with_struct_fields,
)
from shelfcast.operators.joins import lookup_join
from shelfcast.settings import require
from shelfcast.sources.folders import checkpoint, scratch_folder

# Number of candidate anchors per window in each pass; each must be a power of two. The first pass scans
# all text and shuffles few anchors; the second scans the remainder and filters it more precisely.
ANCHOR_CHOICES = (64, 16)
# Number of windows hashed at a time, small enough to fit in the CPU cache.
TILE_SIZE = 2**15

RESULT_SCHEMA = (
    f"n_bytes BIGINT, n_removed BIGINT, removed {SPAN_LIST_TYPE}, kept BINARY"
)


def remove_repeated_bytes(
    docs_df: DataFrame, min_bytes: int = 200, sorter: SuffixSorter = SuffixSorter()
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs at another position.

    Texts are UTF-8. The other occurrence may be in the same text, even overlapping, or in a duplicate row;
    matches never span two texts. All occurrences are removed, and all are detected on the original input.
    Document IDs do not affect the result.

    Adds ``n_bytes``, ``n_removed``, the maximal ``removed`` spans and the ``kept`` bytes, which may be cut
    mid-character. Null text is treated as empty, and texts of any length are searched in full.
    """
    require(min_bytes >= 2, "a repeat has at least two bytes")
    prepare_workers(docs_df.sparkSession)
    passes = [choices for choices in ANCHOR_CHOICES if 2 * choices <= min_bytes] or [2]
    with scratch_folder(docs_df.sparkSession) as folder:
        windows_df = checkpoint(
            _find_repeated_windows(
                to_keyed_bytes(docs_df), min_bytes, passes, sorter, folder
            )
        )
    spans_col = unused_column_name(docs_df, "windows")
    result_struct = chunked_column(
        partial(_remove_byte_spans, min_bytes),
        RESULT_SCHEMA,
        text=text_or_empty().cast("binary"),
        spans=F.col(spans_col),
    )
    return with_struct_fields(
        with_spans(docs_df, windows_df, spans_col), result_struct
    ).drop(spans_col)


def _find_repeated_windows(
    texts: DataFrame,
    length: int,
    passes: Sequence[int],
    sorter: SuffixSorter,
    folder: str,
) -> DataFrame:
    """Return the spans in which repeated windows start, per document key."""
    if not passes:
        return _search_suffix_array(texts, length, sorter, folder)
    occurrences_df = store(
        _find_candidate_passages(texts, length, passes[0], sorter.task_records, folder),
        folder,
    )
    passages_df = occurrences_df.groupBy("text").agg(F.count("*").alias("copies"))
    passages_df = store(with_struct_fields(passages_df, digest(F.col("text"))), folder)

    passage_spans_df = _find_repeated_windows(
        passages_df.drop("copies"), length, passes[1:], sorter, folder
    )
    lookup_df = passages_df.drop("text").join(passage_spans_df, DOC_KEY_COLUMNS, "left")
    lookup_df = lookup_df.select(
        F.struct(*DOC_KEY_COLUMNS).alias("passage"), "copies", "spans"
    )
    full_span = F.array(F.struct("start", "end"))
    spans = F.when(F.col("copies") > 1, full_span).otherwise(
        F.transform("spans", _to_text_span)
    )
    return (
        lookup_join(occurrences_df.drop("text"), lookup_df, ["passage"], "inner")
        .select(*DOC_KEY_COLUMNS, F.explode(spans).alias("span"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_set("span").alias("spans"))
    )


def _find_candidate_passages(
    texts: DataFrame, length: int, choices: int, records_per_task: int, folder: str
) -> DataFrame:
    """Find spans of windows with shared anchors: document key, ``start``, ``end``, ``text`` and its digest."""
    anchor_fn = partial(_extract_anchors, length, choices)
    estimated_anchors = 2 * total_bytes(texts) // choices
    candidates_df = find_repeats(
        texts,
        anchor_fn,
        _candidate_spans,
        TEXT_SPANS_SCHEMA,
        estimated_anchors,
        records_per_task,
    )
    candidate_texts_df = lookup_join(
        texts,
        store(candidates_df.dropDuplicates(DOC_KEY_COLUMNS), folder),
        DOC_KEY_COLUMNS,
        "inner",
    )
    extract_fn = partial(_extract_passages, length, max(records_per_task // 16, length))
    occurrences_df = candidate_texts_df.mapInArrow(
        extract_fn, "id BIGINT, tag BIGINT, start BIGINT, end BIGINT, text BINARY"
    )
    return occurrences_df.withColumn("passage", digest(F.col("text")))


def _search_suffix_array(
    passages_df: DataFrame, length: int, sorter: SuffixSorter, folder: str
) -> DataFrame:
    """Build a suffix array over all passages and find the windows that match an adjacent suffix's prefix."""
    num_blocks = sort_partition_count(
        passages_df.sparkSession, total_bytes(passages_df), sorter.task_records
    )
    grouped = passages_df.withColumn("block", F.pmod("id", F.lit(num_blocks))).groupBy(
        "block"
    )
    level_df = store(
        grouped.applyInArrow(
            lambda rows: _concat_passages(length, rows),
            f"{LEVEL_SCHEMA}, layout BINARY",
        ),
        folder,
    )
    positions_df = sorter.repeated(level_df, length, folder)
    return cogroup_block_messages(
        level_df.select("block", "layout"),
        positions_df,
        _to_passage_spans,
        TEXT_SPANS_SCHEMA,
    )


def _to_text_span(span: Column) -> Column:
    """Convert a passage-relative span to offsets in the passage's source text."""
    return F.struct(
        *((span[field] + F.col("start")).alias(field) for field in ("start", "end"))
    )


def _extract_anchors(
    length: int, choices: int, chunk: pa.RecordBatch
) -> tuple[Occurrences, np.ndarray]:
    """Return one occurrence per run of consecutive windows with the same anchor, and the text offsets."""
    data, offsets = flatten_bytes(chunk["text"])
    starts, hashes, repeated_hashes = ([np.empty(0, np.int64)] for _ in range(3))
    for tile_start in range(0, len(data) - length + 1, TILE_SIZE):
        byte_hashes = BYTE_HASHES.take(
            data[tile_start : tile_start + TILE_SIZE + length - 1]
        )
        min_hashes = RangeHasher(byte_hashes).sliding(length - choices + 1)
        for step in (1 << power for power in range(choices.bit_length() - 1)):
            repeated_hashes.append(
                np.unique(min_hashes[step:][min_hashes[step:] == min_hashes[:-step]])
            )
            min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
        run_starts = np.flatnonzero(is_run_start(min_hashes))
        starts.append(run_starts + tile_start)
        hashes.append(min_hashes[run_starts])
    starts, hashes, repeated_hashes = map(
        np.concatenate, (starts, hashes, repeated_hashes)
    )
    is_new_run = is_run_start(hashes)
    starts = starts[is_new_run]
    hashes = hashes[is_new_run]

    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    bounds = np.sort(np.concatenate([starts, offsets[:-1], window_ends]), kind="stable")
    run_indices = np.flatnonzero(np.diff(bounds))
    run_indices = run_indices[
        bounds[run_indices] < window_ends[owners(bounds[run_indices], offsets)]
    ]
    positions = bounds[run_indices]
    sizes = bounds[run_indices + 1] - bounds[run_indices]
    hashes = hashes[owners(positions, starts)]
    # In periodic text a single run contains its anchor several times, so it may contain duplicate windows.
    is_periodic = (sizes > choices) | np.isin(hashes, repeated_hashes)
    return (
        Occurrences(mix_hash(hashes), positions, sizes, count=1 + is_periodic),
        offsets,
    )


def _candidate_spans(shared: Occurrences, texts: ChunkIndex) -> pa.Table:
    return build_span_table(texts.ids, texts.tags, spans=shared.spans(texts.offsets))


def _extract_passages(
    length: int, most: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes covered by each span of windows, as overlapping passages of up to ``most`` windows."""
    for chunk in chunks(batches):
        data, offsets = flatten_bytes(chunk["text"])
        starts, ends, _ = Spans.from_lists(chunk["spans"], offsets)
        span_idx, passage_idx = segment_indices((ends - starts + most - 1) // most)
        starts = starts[span_idx] + passage_idx * most
        ends, text_idx = np.minimum(starts + most, ends[span_idx]), owners(
            starts, offsets
        )
        passages = [
            data[start : end + length - 1].tobytes() for start, end in zip(starts, ends)
        ]
        span_columns = {
            "start": starts - offsets[text_idx],
            "end": ends - offsets[text_idx],
        }
        key_columns = {name: chunk[name].take(text_idx) for name in DOC_KEY_COLUMNS}
        yield pa.record_batch(
            {**key_columns, **span_columns, "text": pa.array(passages, pa.binary())}
        )


def _concat_passages(length: int, passages: pa.Table) -> pa.Table:
    """Concatenate a block's passages, marking for sorting the suffixes whose window fits in one passage."""
    data, offsets = flatten_bytes(passages["text"].combine_chunks())
    wanted_mask = Spans(offsets[:-1], offsets[1:] - length + 1, offsets).mask()
    layout = pack(np.stack([passages["id"], passages["tag"], np.diff(offsets)]))
    return build_level_row(
        passages["block"][0].as_py(), data, wanted_mask
    ).append_column("layout", pa.array([layout]))


def _to_passage_spans(block: pa.Table, parcels: pa.Table) -> pa.Table:
    """Convert positions in a block's concatenated string to spans within its passages."""
    ids, tags, sizes = unpack_records(block["layout"][0].as_py())
    is_repeated = np.zeros(sizes.sum(), bool)
    if len(parcels):
        is_repeated[unpack_records(*parcels["records"].to_pylist())[0]] = True
    edges = np.flatnonzero(np.diff(is_repeated, prepend=False))
    return build_span_table(
        ids, tags, spans=Spans(edges[::2], edges[1::2], sizes_to_offsets(sizes))
    )


def _remove_byte_spans(length: int, chunk: pa.RecordBatch) -> pa.Array:
    offsets = flatten_bytes(chunk["text"])[1]
    removed = Spans.from_lists(chunk["spans"], offsets, extend=length - 1)
    fields = [
        np.diff(offsets),
        removed.totals(),
        removed.to_lists(),
        removed.cut_from(chunk["text"]),
    ]
    return pa.StructArray.from_arrays(
        fields, ["n_bytes", "n_removed", "removed", "kept"]
    )
