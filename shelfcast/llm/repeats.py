"""Find the keys of each text, such as shingles or symbols, that occur more than once in the corpus."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import (
    mix_hash,
    is_run_start,
    sizes_to_offsets,
    argsort_columns,
)
from shelfcast.llm.cluster import bucket_count, prepare_workers
from shelfcast.llm.parcels import (
    MESSAGE_SCHEMA,
    group_by_target,
    scatter_records,
    gather_records,
    build_message,
)
from shelfcast.llm.spans import Spans
from shelfcast.llm.texts import DOC_KEY_COLUMNS, chunks

KEY, CHECK, COUNT, LEAST = 0, 3, 4, 5
CHUNK_INDEX_SOURCE = -1
TEXT_BYTES_PER_RECORD = 4
# High estimate of the number of chunks per bucket, used only to choose the number of salts.
CHUNKS_PER_BUCKET = 16


class Occurrences(NamedTuple):
    """Keys found in a chunk of texts, each with a caller-defined position (``place``) and ``size``.

    Two occurrences match if both ``key`` (a hash) and ``check`` are equal. In the response, ``count`` is
    the sum and ``least`` the minimum over all matching occurrences in the corpus.
    """

    key: np.ndarray
    place: np.ndarray
    size: np.ndarray | int = 1
    check: np.ndarray | int = 0
    count: np.ndarray | int = 1
    least: np.ndarray | int = 0

    def matrix(self) -> np.ndarray:
        """Return the occurrences as a matrix with one row per field."""
        return np.stack(np.broadcast_arrays(*self))

    def spans(
        self, offsets: np.ndarray, selection: np.ndarray | slice = slice(None)
    ) -> Spans:
        """Return the selected occurrences as spans of length ``size`` starting at ``place``."""
        return Spans(
            self.place[selection], self.place[selection] + self.size[selection], offsets
        )


class ChunkIndex(NamedTuple):
    """The document keys of a chunk's texts, and their offsets in caller-defined units."""

    ids: np.ndarray
    tags: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Exchange:
    """Routes each key from its chunks to the bucket that counts it, and routes the response back.

    With multiple ``salts``, each key is spread over that many *relays*, which pre-aggregate it and send one
    request each to its bucket. A negative message target is a chunk, and a target of ``buckets`` or more is
    a relay awaiting responses. Each step passes through messages addressed to a later step.
    """

    buckets: int
    salts: int

    def steps(self) -> list[Callable[[pa.Table], pa.Table]]:
        """Return the functions to apply to each target's messages, one per shuffle, in order."""
        return (
            [self._answer]
            if self.salts == 1
            else [self._relay, self._answer, self._hand_back]
        )

    def ask(
        self, records: np.ndarray, reply_to: int, salt: int = 0
    ) -> list[pa.RecordBatch]:
        """Build messages that send one record per distinct key to the buckets and the rest to ``reply_to``."""
        is_first = _aggregate_duplicates(records)
        requests = records.compress(is_first, axis=1)
        duplicates = records.compress(~is_first, axis=1)
        duplicates[COUNT] = 0
        targets = (requests[KEY] & 0xFFFFFFFF) * self.buckets >> 32
        targets = (targets + salt) % self.buckets if salt else targets
        return [
            scatter_records(requests, targets, reply_to),
            build_message(duplicates, reply_to, self.buckets),
        ]

    def _relay(self, messages: pa.Table) -> pa.Table:
        target = messages["target"][0].as_py()
        if target < 0:
            return messages
        return pa.Table.from_batches(
            self.ask(np.vstack(gather_records(messages)), self.buckets + target)
        )

    def _answer(self, messages: pa.Table) -> pa.Table:
        target = messages["target"][0].as_py()
        if not 0 <= target < self.buckets:
            return messages
        records, sources = gather_records(messages)
        _aggregate_duplicates(records)
        is_repeated = records[COUNT] > 1
        return pa.table(
            scatter_records(
                records.compress(is_repeated, axis=1), sources[is_repeated], target
            )
        )

    def _hand_back(self, messages: pa.Table) -> pa.Table:
        target = messages["target"][0].as_py()
        if target < 0:
            return messages
        # The relay step appended each record's source chunk as the last field.
        records = gather_records(messages)[0]
        _aggregate_duplicates(records)
        return pa.table(scatter_records(records[:-1], records[-1], target))


def find_repeats(
    texts: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], tuple[Occurrences, np.ndarray]],
    build_result: Callable[[Occurrences, ChunkIndex], pa.Table],
    schema: str,
    estimated_records: int,
    records_per_task: int,
) -> DataFrame:
    """Call ``build_result`` for each chunk of texts with its occurrences whose corpus count is above one.

    ``extract_keys`` returns a chunk's occurrences and the offsets of its texts. ``estimated_records`` is the
    approximate total number of occurrences. The texts themselves are not shuffled.

    A chunk sends one request per distinct key; duplicate occurrences bypass the buckets and reuse the
    response. If there are so many chunks that a hot key present in all of them would still overload a task,
    the ``Exchange`` is salted. Salting does not affect the results.
    """
    prepare_workers(texts.sparkSession)
    num_buckets = bucket_count(texts.sparkSession, estimated_records, records_per_task)
    exchange = Exchange(
        num_buckets,
        min(math.ceil(num_buckets * CHUNKS_PER_BUCKET / records_per_task), num_buckets),
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_chunk_id = TaskContext.get().partitionId() << 32
        for chunk_id, chunk in enumerate(
            chunks(batches, records_per_task * TEXT_BYTES_PER_RECORD), first_chunk_id
        ):
            reply_to = ~chunk_id
            salt = mix_hash(np.array([chunk_id]))[0] % exchange.salts
            occurrences, offsets = extract_keys(chunk)
            yield from exchange.ask(occurrences.matrix(), reply_to, salt)
            yield build_message(
                np.stack([chunk["id"], chunk["tag"], np.diff(offsets)]),
                reply_to,
                CHUNK_INDEX_SOURCE,
            )

    def apply_step(
        messages: DataFrame, step: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        return group_by_target(messages, num_buckets).applyInArrow(
            lambda group: step(group.drop("task")), MESSAGE_SCHEMA
        )

    def process_responses(messages: pa.Table) -> pa.Table:
        is_chunk_index = messages["source"].to_numpy() == CHUNK_INDEX_SOURCE
        ids, tags, sizes = gather_records(messages.filter(is_chunk_index))[0]
        records = gather_records(messages.filter(~is_chunk_index))[0]
        _aggregate_duplicates(records)
        return build_result(
            Occurrences(*records), ChunkIndex(ids, tags, sizes_to_offsets(sizes))
        )

    # Sort the input so that a retried task produces the same chunks.
    requests = texts.sortWithinPartitions(*DOC_KEY_COLUMNS).mapInArrow(
        build_requests, MESSAGE_SCHEMA
    )
    return (
        reduce(apply_step, exchange.steps(), requests)
        .groupBy("target")
        .applyInArrow(process_responses, schema)
    )


def _aggregate_duplicates(records: np.ndarray) -> np.ndarray:
    """Sum ``count`` and minimise ``least`` over matching records in place; return a mask of first occurrences.

    Most keys are unique, so a cheap sort on the key prefix filters out nearly all of those first.
    """
    key_prefix = records[KEY] >> 32
    order = argsort_columns(key_prefix)
    is_start = is_run_start(key_prefix[order])
    order = order[~(is_start & np.roll(is_start, -1))]
    order = order[argsort_columns(records[KEY, order], records[CHECK, order])]

    is_start = is_run_start(records[KEY, order], records[CHECK, order])
    starts = np.flatnonzero(is_start)
    group_idx = np.cumsum(is_start) - 1
    for field, reduction in ((COUNT, np.add), (LEAST, np.minimum)):
        records[field, order] = reduction.reduceat(records[field, order], starts)[
            group_idx
        ]
    is_first = np.ones(records.shape[1], bool)
    is_first[order] = is_start
    return is_first
