from bisect import bisect_left

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.suffix_array import PrefixNamingSort
from tests.llm.test_arrays import matrix

FIELD_STRATEGY = st.integers(0, 2**63 - 1) | st.integers(0, 2)
RECORDS_STRATEGY = st.lists(st.tuples(FIELD_STRATEGY, FIELD_STRATEGY, FIELD_STRATEGY))
SORT = PrefixNamingSort(2, sampled=False)


@settings(deadline=None)
@given(RECORDS_STRATEGY, RECORDS_STRATEGY.map(sorted))
def test_bucket_assignment_matches_bisect_left(records, splitters):
    records = records + splitters
    expected = [bisect_left(splitters, record) for record in records]
    assert SORT.buckets(matrix(records), matrix(splitters)).tolist() == expected


def test_binary_search_runs_only_for_records_near_splitters(monkeypatch):
    records = np.random.default_rng(1).integers(2**24, size=(20_000, 3)).tolist()
    splitters = sorted(records[:100])
    search_sizes = []
    original_search = np.searchsorted
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda *args: search_sizes.append(len(args[1])) or original_search(*args),
    )
    buckets = SORT.buckets(matrix(records), matrix(splitters))
    assert buckets.tolist() == [bisect_left(splitters, record) for record in records]
    assert sum(search_sizes) < 500
