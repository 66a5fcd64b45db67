import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.arrays import HashTable, argsort_columns
from shelfcast.llm.parcels import scatter_records, pack, unpack_records
from shelfcast.llm.spans import Spans
from shelfcast.llm.texts import Words, chunks
from tests.llm.brute_force import WORD_PATTERN

INT64_VALUES = st.integers(-(2**63), 2**63 - 1) | st.integers(-2, 2)
ROWS = st.lists(st.tuples(INT64_VALUES, st.integers(0, 3), INT64_VALUES))
NO_DEADLINE = settings(deadline=None)


def matrix(rows):
    return np.array(rows, np.int64).reshape(-1, 3).T


@NO_DEADLINE
@given(ROWS)
def test_argsort_columns_matches_stable_tuple_sort(rows):
    assert argsort_columns(*matrix(rows)).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


@pytest.mark.parametrize(
    "bits", [(0,), (19,), (20,), (51,), (52,), (3, 48), (2, 64, 1), (1, 0, 30, 30, 60)]
)
def test_large_inputs_are_sorted_and_partitioned_without_lexsort(bits, monkeypatch):
    rng = np.random.default_rng(1)
    records = np.stack(
        [rng.integers(2**width, size=5000, dtype=np.uint64) for width in bits]
    ).view(np.int64)
    records = records[:, rng.integers(5000, size=5000)] ^ -(2**40)
    expected = np.lexsort(records[::-1])
    monkeypatch.setattr(np, "lexsort", None)
    assert argsort_columns(*records).tolist() == expected.tolist()
    targets = rng.integers(-1, 9, size=5000)
    unpacked = unpack_records(
        *scatter_records(records, targets, 0)["records"].to_pylist()
    )
    assert unpacked.tolist() == records[:, np.argsort(targets, kind="stable")].tolist()


@NO_DEADLINE
@given(st.lists(INT64_VALUES, unique=True), st.lists(INT64_VALUES))
def test_hash_table_finds_only_inserted_keys(keys, probe_keys):
    indices = HashTable(np.array(keys, np.int64)).find(
        np.array(keys + probe_keys, np.int64)
    )
    assert indices.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


@NO_DEADLINE
@given(ROWS)
def test_records_round_trip_through_pack_and_scatter(rows):
    records = matrix(rows)
    assert unpack_records(pack(records), pack(records[:, :1])).T.tolist() == list(
        map(list, rows + rows[:1])
    )
    unpacked = [
        (block["target"], tuple(record))
        for block in scatter_records(records, records[1], 0).to_pylist()
        for record in unpack_records(block["records"]).T
    ]
    assert unpacked == [(row[1], row) for row in sorted(rows, key=lambda row: row[1])]


@NO_DEADLINE
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "abcdefgh", "é", "\0", " ", "\n", "\xa0"])).map(
            "".join
        )
    )
)
def test_word_hashes_are_consistent_and_collision_free(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [WORD_PATTERN.findall(text) for text in texts]
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    pairs = set(zip(words.hashes().tolist(), sum(expected, [])))
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


def test_spans_merge_within_a_text_but_not_across_texts():
    spans = Spans(
        np.array([4, 0, 5, 2, 8]), np.array([5, 3, 7, 4, 9]), np.array([0, 5, 5, 9])
    )
    spans_by_text = [
        [(span["start"], span["end"]) for span in row]
        for row in spans.to_lists().to_pylist()
    ]
    assert spans_by_text == [[(0, 5)], [], [(0, 2), (3, 4)]]
    assert spans.cut_from(pa.array(["hello", "", "abcd"])).to_pylist() == [
        b"",
        b"",
        b"c",
    ]


def test_chunks_split_by_size_on_row_boundaries():
    batch = pa.record_batch({"text": ["ab", "", "c", "too long", "d"]})
    assert [chunk["text"].to_pylist() for chunk in chunks([batch], 3)] == [
        ["ab", "", "c"],
        ["too long"],
        ["d"],
    ]
