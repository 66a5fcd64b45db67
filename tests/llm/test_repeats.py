from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from shelfcast.llm.arrays import mix_hash
from shelfcast.llm.parcels import gather_records
from shelfcast.llm.repeats import Exchange, Occurrences, find_repeats
from shelfcast.llm.texts import Words, to_keyed_bytes
from tests.llm.corpus import count_combinations, documents


def max_partition_load(exchange, num_chunks):
    """Return the maximum records per target partition when each chunk has one hot key and one unique key."""
    batches, max_load = [], 0
    for chunk_index in range(num_chunks):
        records = Occurrences(
            mix_hash(np.array([-1, chunk_index])), np.arange(2)
        ).matrix()
        batches += exchange.ask(records, ~chunk_index, chunk_index % exchange.salts)
    blocks = pa.Table.from_batches(batches)
    for step in exchange.steps():
        targets = [
            target for target in blocks["target"].unique().to_pylist() if target >= 0
        ]
        groups = [
            blocks.filter(pc.equal(blocks["target"], target)) for target in targets
        ]
        max_load = max(max_load, *(len(gather_records(group)[1]) for group in groups))
        blocks = pa.concat_tables(map(step, groups))
    return max_load


def test_salting_spreads_hot_key_across_partitions():
    assert max_partition_load(Exchange(buckets=32, salts=1), 800) >= 800
    assert max_partition_load(Exchange(buckets=32, salts=16), 800) < 100


@pytest.mark.parametrize("task_records", [16, 48, 2**19])
def test_counts_are_independent_of_salt_count(spark, task_records):
    rows = [(n, f"all w{n % 7} all only{n} pair{n // 2}") for n in range(90)] + [
        (90, None),
        (91, "alone"),
    ]

    def extract_occurrences(chunk):
        words = Words.of(chunk["text"])
        ids = np.repeat(chunk["id"].to_numpy(), np.diff(words.offsets))
        return (
            Occurrences(words.hashes(), np.arange(len(ids)), least=ids),
            words.offsets,
        )

    def build_result(repeats, texts):
        ids = np.repeat(texts.ids, np.diff(texts.offsets))[repeats.place]
        return pa.table({"id": ids, "total": repeats.count, "least": repeats.least})

    texts = to_keyed_bytes(documents(spark, rows))
    schema = "id BIGINT, total BIGINT, least BIGINT"
    result = find_repeats(
        texts, extract_occurrences, build_result, schema, 6 * task_records, task_records
    )

    occurrences = [
        (doc_id, word) for doc_id, text in rows for word in (text or "").split()
    ]
    word_counts = Counter(word for _, word in occurrences)
    first_doc_ids = {word: doc_id for doc_id, word in reversed(occurrences)}
    assert count_combinations(result, "id", "total", "least") == Counter(
        (doc_id, word_counts[word], first_doc_ids[word])
        for doc_id, word in occurrences
        if word_counts[word] > 1
    )
