"""Deduplicate passages across documents using recompression (Jeż, 2015).

Rounds alternate between compressing runs of one symbol and pairs of a *left* and a *right* symbol. A symbol
is a hash of its content, and its side is a hash of the symbol and the round. All tasks therefore build the
same grammar without sharing a dictionary, and identical passages get the same symbols except near their ends.

Symbols are then matched across the corpus. A long symbol that also occurs in an earlier document is a
confirmed duplicate. Shorter duplicates, and the ends of long ones, are detected by each window's *anchor*: its
highest-level symbol that does not depend on the surrounding text. A second exchange verifies those windows.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    SECOND_MULTIPLIER,
    RangeHasher,
    combine,
    mix_hash,
    is_run_start,
    owners,
    sizes_to_offsets,
)
from shelfcast.llm.cluster import RECORDS_PER_TASK, store
from shelfcast.llm.repeats import ChunkIndex, Occurrences, find_repeats
from shelfcast.llm.spans import (
    SPAN_LIST_TYPE,
    TEXT_SPANS_SCHEMA,
    Spans,
    build_span_table,
    with_spans,
)
from shelfcast.llm.texts import (
    DOC_KEY_COLUMNS,
    Words,
    to_keyed_bytes,
    chunked_column,
    flatten_bytes,
    unused_column_name,
    total_bytes,
    text_or_empty,
    with_struct_fields,
)
from shelfcast.operators.joins import lookup_join
from shelfcast.settings import require
from shelfcast.sources.folders import checkpoint, scratch_folder

# Each pair compression round shortens a text by a quarter, so the final symbols cover about 100 words.
MAX_ROUNDS = 32
# Rough estimate for prose, used only to choose the number of buckets.
BYTES_PER_ANCHOR = 16

RESULT_SCHEMA = (
    f"n_words BIGINT, n_removed BIGINT, removed {SPAN_LIST_TYPE}, text STRING"
)


class RecompressionRound(NamedTuple):
    """The symbol sequence after one round of recompression.

    ``bounds`` holds the symbol boundaries as word positions, and ``is_new`` flags symbols created this round.
    If a passage's stable (context-independent) symbols ran from a to b before the round, they now run from
    ``sure_first[a]`` to ``sure_last[b]``, because either end may have merged with a symbol outside that range.
    """

    names: np.ndarray
    bounds: np.ndarray
    is_new: np.ndarray
    sure_first: np.ndarray
    sure_last: np.ndarray


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, records_per_task: int = RECORDS_PER_TASK
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and not normalised; word sequences are compared by 128-bit hashes.
    Windows are matched against the original input. Rows with the same id are not deduplicated against each other.

    Replaces ``text`` with the remaining text, and adds ``n_words`` (of the input), ``n_removed`` and the
    ``removed`` word spans. Whitespace following a removed word is removed too, and all other whitespace
    is preserved. Null text becomes empty. Texts are searched in full, regardless of length.
    """
    temp_col = unused_column_name(docs, "windows")
    df = with_spans(
        docs, _find_repeated_windows(docs, window, records_per_task), temp_col
    )
    return with_struct_fields(df, _removal_result_column(F.col(temp_col), window)).drop(
        temp_col
    )


def drop_repeated_passages(
    docs: DataFrame, window: int = 13, records_per_task: int = RECORDS_PER_TASK
) -> DataFrame:
    """Like ``remove_repeated_passages``, but add no columns and drop rows whose words are all removed."""
    temp_col = unused_column_name(docs, "windows")
    df = with_spans(
        docs, _find_repeated_windows(docs, window, records_per_task), temp_col
    )
    df = df.withColumn(temp_col, _removal_result_column(F.col(temp_col), window))
    result = F.col(temp_col)
    # Use explode, because a filter would be pushed below the removal step and evaluate it twice.
    should_keep = (result["n_removed"] == 0) | (result["n_removed"] < result["n_words"])
    return df.withColumn(
        "text", F.explode(F.when(should_keep, F.array(result["text"])))
    ).drop(temp_col)


def recompress(word_hashes: np.ndarray) -> Iterator[RecompressionRound]:
    """Recompress a sequence of word hashes, yielding the state after each round."""
    symbols = word_hashes
    bounds = np.arange(len(word_hashes) + 1)
    for round_idx in range(MAX_ROUNDS):
        if round_idx % 2 == 0:
            is_start = is_run_start(symbols)
            may_merge_previous = 1
            may_merge_next = 1
        else:
            may_merge_next = mix_hash(symbols + round_idx) < 0
            may_merge_previous = ~may_merge_next
            is_start = np.ones(len(symbols), bool)
            is_start[1:] = ~(may_merge_next[:-1] & may_merge_previous[1:])
        edges = np.append(np.flatnonzero(is_start), len(symbols))
        starts = edges[:-1]
        sizes = np.diff(edges)
        parents = np.cumsum(is_start) - 1
        new_idx = np.flatnonzero(sizes > 1)
        new_symbols = combine(
            symbols[starts[new_idx]], symbols[starts[new_idx] + 1], sizes[new_idx]
        )
        symbols, bounds = symbols[starts], bounds[edges]
        symbols[new_idx] = new_symbols
        yield RecompressionRound(
            symbols,
            bounds,
            sizes > 1,
            parents + may_merge_previous,
            parents - may_merge_next,
        )


def _find_repeated_windows(
    docs: DataFrame, window: int, records_per_task: int
) -> DataFrame:
    """Return, per document key, the spans of start positions of windows found in an earlier document."""
    require(window >= 1, "a window has at least one word")
    texts = to_keyed_bytes(docs)
    with scratch_folder(docs.sparkSession) as folder:
        estimated_records, schema = (
            total_bytes(texts) // BYTES_PER_ANCHOR,
            f"{TEXT_SPANS_SCHEMA}, suspects {SPAN_LIST_TYPE}",
        )
        matched = find_repeats(
            texts,
            partial(_extract_symbols, window),
            _classify_windows,
            schema,
            estimated_records,
            records_per_task,
        )
        matched = store(matched.dropDuplicates(DOC_KEY_COLUMNS), folder)

        candidates = matched.where(F.size("suspects") > 0).drop("spans")
        estimated_records = (
            candidates.select(F.inline("suspects"))
            .agg(F.sum(F.col("end") - F.col("start")))
            .first()[0]
        )
        candidate_texts = lookup_join(texts, candidates, DOC_KEY_COLUMNS, "inner")
        hash_windows = partial(_hash_candidate_windows, window)
        verified = find_repeats(
            candidate_texts,
            hash_windows,
            _confirm_repeated_windows,
            TEXT_SPANS_SCHEMA,
            estimated_records or 0,
            records_per_task,
        )
        repeated = (
            matched.drop("suspects")
            .where(F.size("spans") > 0)
            .union(verified)
            .groupBy(*DOC_KEY_COLUMNS)
        )
        return checkpoint(
            store(
                repeated.agg(F.flatten(F.collect_set("spans")).alias("spans")), folder
            )
        )


def _removal_result_column(window_spans: Column, window: int) -> Column:
    return chunked_column(
        partial(_remove_word_spans, window),
        RESULT_SCHEMA,
        text=text_or_empty().cast("binary"),
        spans=window_spans,
    )


def _extract_symbols(
    window: int, chunk: pa.RecordBatch
) -> tuple[Occurrences, np.ndarray]:
    """Extract long symbols and anchors, each with the range of windows it represents.

    A long symbol uses a second hash of its words as its check value. An anchor has no check value, and
    includes the adjacent word on each side. A window with no stable multi-word symbol is its own anchor.
    """
    words = Words.of(chunk["text"])
    ids = chunk["id"].to_numpy()
    hashes, (window_text_idx, window_starts) = words.hashes(), words.windows(window)
    hasher = RangeHasher(hashes)
    padded_hashes = np.pad(hashes, 1)
    anchors = hasher.of(window_starts, window_starts + window)
    occurrences = []
    active_windows = np.arange(len(window_starts))
    first = window_starts
    last = window_starts + window - 1

    for state in recompress(hashes):
        new_idx = np.flatnonzero(state.is_new)
        symbols = state.names[new_idx]
        starts = state.bounds[new_idx]
        ends = state.bounds[new_idx + 1]
        if len(active_windows):
            first = state.sure_first[first]
            last = state.sure_last[last]
            stable_idx = np.flatnonzero(first <= last)
            active_windows = active_windows[stable_idx]
            first = first[stable_idx]
            last = last[stable_idx]
            new_prefix_sum = sizes_to_offsets(state.is_new)
            leftmost = new_prefix_sum[first]
            updated_idx = np.flatnonzero(new_prefix_sum[1:][last] > leftmost)
            anchors[active_windows[updated_idx]] = combine(
                symbols, padded_hashes[starts], padded_hashes[ends + 1]
            )[leftmost[updated_idx]]

        long_idx = np.flatnonzero(ends - starts >= 2 * window)
        text_idx = owners(starts[long_idx], words.offsets)
        in_bounds = ends[long_idx] <= words.offsets[text_idx + 1]
        symbols = symbols[long_idx[in_bounds]]
        starts = starts[long_idx[in_bounds]]
        ends = ends[long_idx[in_bounds]]
        checks = hasher.of(starts, ends) | 1
        occurrences.append(
            Occurrences(
                symbols,
                starts,
                ends - starts - window + 1,
                checks,
                least=ids[text_idx[in_bounds]],
            )
        )

    run_starts = np.flatnonzero(is_run_start(anchors, window_text_idx))
    occurrences.append(
        Occurrences(
            anchors[run_starts],
            window_starts[run_starts],
            np.diff(run_starts, append=len(window_starts)),
        )
    )
    return (
        Occurrences(*np.hstack([part.matrix() for part in occurrences])),
        words.offsets,
    )


def _classify_windows(shared: Occurrences, texts: ChunkIndex) -> pa.Table:
    """Confirm windows inside an earlier document's long symbol; others with a shared anchor are candidates."""
    confirmed = shared.spans(
        texts.offsets, (shared.check != 0) & _is_later_occurrence(shared, texts)
    )
    starts = np.flatnonzero(
        shared.spans(texts.offsets, shared.check == 0).mask() & ~confirmed.mask()
    )
    return build_span_table(
        texts.ids,
        texts.tags,
        spans=confirmed,
        suspects=Spans(starts, starts + 1, texts.offsets),
    )


def _hash_candidate_windows(
    window: int, chunk: pa.RecordBatch
) -> tuple[Occurrences, np.ndarray]:
    words = Words.of(chunk["text"])
    hashes = words.hashes()
    starts = np.flatnonzero(Spans.from_lists(chunk["suspects"], words.offsets).mask())
    keys = RangeHasher(hashes).of(starts, starts + window)
    checks = RangeHasher(mix_hash(hashes), SECOND_MULTIPLIER).of(
        starts, starts + window
    )
    ids = chunk["id"].to_numpy()[owners(starts, words.offsets)]
    return Occurrences(mix_hash(keys), starts, check=checks, least=ids), words.offsets


def _confirm_repeated_windows(shared: Occurrences, texts: ChunkIndex) -> pa.Table:
    return build_span_table(
        texts.ids,
        texts.tags,
        spans=shared.spans(texts.offsets, _is_later_occurrence(shared, texts)),
    )


def _is_later_occurrence(shared: Occurrences, texts: ChunkIndex) -> np.ndarray:
    return np.repeat(texts.ids, np.diff(texts.offsets))[shared.place] > shared.least


def _remove_word_spans(window: int, chunk: pa.RecordBatch) -> pa.Array:
    words = Words.of(chunk["text"])
    byte_offsets = flatten_bytes(chunk["text"])[1]
    removed = Spans.from_lists(chunk["spans"], words.offsets, extend=window - 1)
    next_word_starts = np.append(words.starts, byte_offsets[-1])[removed.ends]
    text_ends = byte_offsets[owners(removed.starts, words.offsets) + 1]
    byte_spans = Spans(
        words.starts[removed.starts],
        np.minimum(next_word_starts, text_ends),
        byte_offsets,
    )
    remaining_text = byte_spans.cut_from(chunk["text"]).view(pa.string())
    fields = [
        np.diff(words.offsets),
        removed.totals(),
        removed.to_lists(),
        remaining_text,
    ]
    return pa.StructArray.from_arrays(
        fields, ["n_words", "n_removed", "removed", "text"]
    )
