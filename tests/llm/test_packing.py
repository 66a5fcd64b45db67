import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.jobs import TRAINING_TOKENIZER, packing_plan, build_training_segments
from shelfcast.llm.packing import (
    SEGMENT_SCHEMA,
    assemble_sequences,
    first_fit,
    pack_segments,
)
from shelfcast.llm.tables import read_corpus_table, read_tokenizer
from tests.llm.corpus import count_combinations, documents, make_edge_case_rows
from tests.support import to_sorted_pandas, to_sorted_tuples


def encode_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def expected_pieces(spark, rows):
    tokenizer = Tokenizer.from_str(read_tokenizer(spark, TRAINING_TOKENIZER))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 2048):
            yield doc_id, start, len(ids[start : start + 2048]), len(
                ids
            ), encode_token_ids(ids[start : start + 2048])


def packing_efficiency(packed_df):
    segments = to_sorted_pandas(
        packed_df.select("sequence_id", "offset", "length"), "sequence_id", "offset"
    )
    lengths = segments.groupby("sequence_id")["length"]
    assert (lengths.cumsum() - segments["length"]).equals(
        segments["offset"]
    ) and lengths.sum().max() <= 2048
    return lengths.sum().mean() / 2048


@settings(deadline=None)
@given(st.lists(st.integers(1, 10)))
def test_first_fit_matches_linear_scan(lengths):
    loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(loads) if load + length <= 10)
        expected.append((bin_index, loads[bin_index]))
        loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 10))) == expected


def test_first_fit_rejects_oversized_segment():
    with pytest.raises(ValueError, match="must fit"):
        first_fit([11], 10)


def test_packing_plan_covers_every_token_once_with_little_padding(spark, medium_dir):
    plan = packing_plan(spark, medium_dir)
    rows = (
        read_corpus_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = Counter(
        (*segment, zlib.crc32(ids)) for *segment, ids in expected_pieces(spark, rows)
    )
    assert (
        count_combinations(plan, "doc_id", "start", "length", "doc_tokens", "ids_crc32")
        == expected
    )
    assert packing_efficiency(plan) > 0.99


def test_packs_edge_case_rows_across_multiple_groups(spark):
    rows = make_edge_case_rows() + [(7, "the same row")] * 100
    packed_df = pack_segments(
        build_training_segments(documents(spark, rows)), group_size=50
    )
    expected = Counter(expected_pieces(spark, rows))
    assert (
        count_combinations(packed_df, "doc_id", "start", "length", "doc_tokens", "ids")
        == expected
    )
    assert (
        packing_efficiency(packed_df) > 0.9
        and len(count_combinations(packed_df.where("doc_id = 7"), "sequence_id")) >= 5
    )


def test_sequences_are_packed_longest_first_and_padded_unless_power_of_two(spark):
    rows = [
        (n, 0, length, length, encode_token_ids([n] * length))
        for n, length in enumerate([2, 4, 5, 5, 6], 1)
    ]
    extra_columns = (
        F.lit("extra").alias(name)
        for name in ("group", "lot", "piece", "offset", "a.b")
    )
    packed_df = pack_segments(
        spark.createDataFrame(rows, SEGMENT_SCHEMA).select("*", *extra_columns),
        capacity=8,
    )
    assert set(to_sorted_tuples(packed_df, "group", "lot")) == {("extra", "extra")}
    assert to_sorted_tuples(assemble_sequences(packed_df, pad_id=9, capacity=8)) == [
        (0, 8, [6, 2], encode_token_ids([5] * 6 + [1] * 2)),
        (1, 5, [5], encode_token_ids([3] * 5 + [9] * 3)),
        (2, 5, [5], encode_token_ids([4] * 5 + [9] * 3)),
        (3, 4, [4], encode_token_ids([2] * 4)),
    ]


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_segments(build_training_segments(documents(spark, [])))
        ).collect()
        == []
    )
