"""Distributed suffix sorting with DC3, the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003).

The triples starting at the sampled positions, 1 and 2 modulo 3, are sorted and given lexicographic names.
The reduced strings of names are sorted recursively, which ranks the sampled suffixes. Any two suffixes can
then be compared by at most two symbols and one rank, so the remaining ones can be merged in. Each level
triples the length that a symbol represents, and recursion stops once the required prefix is a few symbols long.

A *level* is a DataFrame of strings, each small enough for one task, whose suffixes are all sorted together.
The strings, or *blocks*, are numbered from 0 and should have similarly distributed content.
Every sort is a distributed sample sort. Ties between splitters are broken by position, so equal suffixes
spread across buckets instead of causing skew. Names and ranks preserve order but are not consecutive.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.arrays import RangeHasher, mix_hash, is_run_start, argsort_columns
from shelfcast.llm.cluster import RECORDS_PER_TASK, bucket_count, prepare_workers, store
from shelfcast.llm.parcels import (
    MESSAGE_SCHEMA,
    group_by_target,
    scatter_records,
    gather_records,
    pack,
    unpack_records,
)
from shelfcast.settings import require
from shelfcast.sources.folders import scratch_folder

LEVEL_SCHEMA = "block BIGINT, n_symbols BIGINT, n_wanted BIGINT, cells BINARY"
LEVEL_COLUMNS = ["block", "n_symbols", "n_wanted", "cells"]
SYMBOL, WANTED, RANK = range(3)

BYTE_HASHES = mix_hash(np.arange(256))

# Prefixes of up to this many symbols are cheaper to sort directly than with another level of recursion.
DIRECT_DEPTH = 8
# Together these bound the size of the splitter sample, and therefore the number of splitters.
SAMPLES_PER_BUCKET, MAX_BUCKETS = 32, 2**16
# Fraction of the blocks to sample from, and the minimum number of blocks to read.
SAMPLED_SHARE, MIN_SAMPLED_BLOCKS = 0.2, 48
# Each task sorts up to this many buckets sequentially, to amortize task startup and file overhead.
BUCKETS_PER_TASK = 4
# Use more partitions than memory requires only while messages still average this many records.
RECORDS_PER_MESSAGE = 2**14
# Maximum number of equal-width ranges in the bucket lookup table. Ranges containing a splitter need a search.
KEY_RANGES = 2**17


def sort_partition_count(
    spark: SparkSession, num_records: int, records_per_task: int
) -> int:
    """Return the number of blocks, or buckets, to partition the records of a sort into.

    Every block sends a message to every bucket, so the message count is the square of this number.
    """
    required = math.ceil(num_records / records_per_task)
    max_efficient = math.isqrt(num_records // RECORDS_PER_MESSAGE)
    return min(
        bucket_count(spark, num_records, records_per_task),
        max(required, max_efficient, 1),
    )


def build_level_row(block: int, *cells: np.ndarray) -> pa.Table:
    """Build one row of a level from a block's symbols, its mask of suffixes to sort, and optional ranks."""
    payload = pack(np.stack(cells, dtype=np.int64))
    return pa.table(
        [[block], [len(cells[SYMBOL])], [int(cells[WANTED].sum())], [payload]],
        LEVEL_COLUMNS,
    )


def cogroup_block_messages(
    blocks_df: DataFrame,
    parcels: DataFrame,
    handler: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``handler`` with each block's row and the messages sent to that block."""
    cogrouped = blocks_df.groupBy("block").cogroup(parcels.groupBy("target"))
    return cogrouped.applyInArrow(lambda row, messages: handler(row, messages), schema)


class Splitters(NamedTuple):
    """Bucket boundary records, their source blocks, and the number of ranks reserved per bucket (``room``)."""

    records: np.ndarray
    blocks: np.ndarray
    room: int


class Sort(Protocol):
    """Interface for a distributed sample sort. The first field of each record is the suffix's first symbol."""

    def count(self) -> Column:
        """Return the approximate number of positions to sort in each block."""

    def chosen(self, cells: np.ndarray) -> np.ndarray:
        """Return a mask of the positions to sort in a block."""

    def can_split(self, positions: np.ndarray) -> np.ndarray:
        """Filter randomly sampled positions to the roughly one third that are eligible as splitters."""

    def records(self, cells: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Build the records to shuffle for the given positions."""

    def order(self, records: np.ndarray) -> np.ndarray:
        """Return the indices that sort the records."""

    def buckets(self, records: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Return each record's bucket index, the number of sorted splitters that precede it."""

    def answer(
        self, records: np.ndarray, blocks: np.ndarray, bucket: int, splitters: Splitters
    ) -> pa.RecordBatch:
        """Process one bucket and return the result messages for its records' source blocks."""


@dataclass(frozen=True)
class PrefixNamingSort:
    """Assigns order-preserving names to prefixes of ``width`` symbols. Equal prefixes get the same name.

    Sorts the sampled positions if ``sampled`` is set, otherwise the ``WANTED`` positions.
    Each record holds a prefix and its position.
    """

    width: int
    sampled: bool

    def count(self) -> Column:
        return F.col("n_symbols") * 2 / 3 if self.sampled else F.col("n_wanted")

    def chosen(self, cells: np.ndarray) -> np.ndarray:
        return _sample_mask(cells.shape[1]) if self.sampled else cells[WANTED] != 0

    def can_split(self, positions: np.ndarray) -> np.ndarray:
        return positions[::3]

    def records(self, cells: np.ndarray, positions: np.ndarray) -> np.ndarray:
        symbols = np.pad(cells[SYMBOL], (0, self.width))
        return np.stack(
            [*(symbols[offset:][positions] for offset in range(self.width)), positions]
        )

    def order(self, records: np.ndarray) -> np.ndarray:
        return argsort_columns(*records)

    def buckets(self, records: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        return _count_boundaries_below(list(records), list(splitters))

    def answer(
        self, records: np.ndarray, blocks: np.ndarray, bucket: int, splitters: Splitters
    ) -> pa.RecordBatch:
        prefixes = records[:-1]
        boundaries = splitters.records[:-1]
        order = argsort_columns(*prefixes)
        names = np.empty(len(order), np.int64)
        names[order] = (
            np.cumsum(is_run_start(*(row[order] for row in prefixes)))
            + bucket * splitters.room
        )
        # A splitter's prefix can span several buckets, so derive its name from the first matching splitter.
        for boundary in boundaries[:, max(bucket - 1, 0) : bucket + 1].T:
            first_match = _matching_prefix_indices(boundaries, boundary)[0]
            names[_matching_prefix_indices(prefixes, boundary)] = (
                first_match + 1
            ) * splitters.room
        # Strings are implicitly zero-padded at every level, so an all-zero prefix must be named 0.
        names[~prefixes.any(axis=0)] = 0
        return scatter_records(np.stack([records[-1], names]), blocks, bucket)


@dataclass(frozen=True)
class SuffixMergeSort:
    """Ranks the ``WANTED`` suffixes, given the ranks of the sampled suffixes.

    Each record holds two symbols, the ranks at the first two sampled positions at or after its own, and its
    position. Splitters are at positions 1 modulo 3, so a single key compares them with each residue class.
    """

    def count(self) -> Column:
        return F.col("n_wanted")

    def chosen(self, cells: np.ndarray) -> np.ndarray:
        return cells[WANTED] != 0

    def can_split(self, positions: np.ndarray) -> np.ndarray:
        return positions[_mod3(positions) == 1]

    def records(self, cells: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return np.stack(self._fields(cells, positions))

    def order(self, records: np.ndarray) -> np.ndarray:
        return argsort_columns(self._places(records))

    def buckets(self, records: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        symbol1, _, rank1, rank2, positions = records[:5]
        residues = _mod3(positions)
        buckets = np.empty(len(positions), np.int64)
        next_rank = np.where(residues == 0, rank1, rank2)
        for indices, keys, fields in (
            (np.flatnonzero(residues < 2), (symbol1, next_rank, positions), [0, 3, 4]),
            (np.flatnonzero(residues == 2), (rank1, positions), [2, 4]),
        ):
            boundaries = splitters[fields][:, argsort_columns(*splitters[fields])]
            buckets[indices] = _count_boundaries_below(
                [key[indices] for key in keys], list(boundaries)
            )
        return buckets

    def answer(
        self, records: np.ndarray, blocks: np.ndarray, bucket: int, splitters: Splitters
    ) -> pa.RecordBatch:
        ranks = self._places(records) + (bucket * splitters.room + 1)
        return scatter_records(np.stack([records[4], ranks]), blocks, bucket)

    def _fields(self, cells: np.ndarray, positions: np.ndarray) -> list[np.ndarray]:
        symbols = np.pad(cells[SYMBOL], (0, 2))
        ranks = np.pad(cells[RANK], (0, 2))
        residues = _mod3(positions)
        rank1 = ranks[positions + (residues == 0)]
        rank2 = ranks[1:][positions + (residues != 1)]
        return [symbols[positions], symbols[1:][positions], rank1, rank2, positions]

    def _places(self, records: np.ndarray) -> np.ndarray:
        """Rank the records locally by merging each pair of residue classes and summing predecessor counts."""
        symbol1, symbol2, rank1, rank2, positions = records[:5]
        residues = _mod3(positions)
        local_ranks = np.zeros(len(positions), np.int64)
        for primary_residue, excluded_residue, keys in (
            (0, 2, (symbol1, np.where(residues == 0, rank1, rank2))),
            (1, 0, (rank1,)),
            (2, 1, (symbol1, symbol2, rank2)),
        ):
            indices = np.flatnonzero(residues != excluded_residue)
            indices = indices.take(
                argsort_columns(*(key.take(indices) for key in keys))
            )
            is_primary = residues.take(indices) == primary_residue
            num_preceding = np.cumsum(is_primary)
            primary_indices = np.flatnonzero(is_primary)
            num_preceding[primary_indices] = primary_indices
            np.add.at(local_ranks, indices, num_preceding)
        return local_ranks


@dataclass(frozen=True)
class NeighbourComparisonSort(SuffixMergeSort):
    """Merges byte suffixes and returns those that share a prefix with a neighbour in sorted order.

    Prefixes of ``length`` bytes are compared by a 64-bit hash. Since only neighbours are compared, the
    collision probability grows linearly rather than quadratically with the number of suffixes.
    """

    length: int

    def records(self, cells: np.ndarray, positions: np.ndarray) -> np.ndarray:
        prefix_hashes = RangeHasher(BYTE_HASHES[cells[SYMBOL]]).of(
            positions, positions + self.length
        )
        return np.stack([*self._fields(cells, positions), prefix_hashes])

    def answer(
        self, records: np.ndarray, blocks: np.ndarray, bucket: int, splitters: Splitters
    ) -> pa.RecordBatch:
        # Equal prefixes in different buckets have a splitter with the same prefix between them. That
        # splitter may itself be one of the pair, so each bucket checks two splitters on either side.
        adjacent = slice(max(bucket - 2, 0), bucket + 2)
        positions, prefix_hashes = np.hstack(
            [records[4:], splitters.records[4:, adjacent]]
        )
        blocks = np.append(blocks, splitters.blocks[adjacent])
        lower_splitters, upper_splitters = np.split(
            np.arange(records.shape[1], len(blocks)), [min(bucket, 2)]
        )
        order = np.concatenate([lower_splitters, self.order(records), upper_splitters])

        matches_previous = ~is_run_start(prefix_hashes[order]) & is_run_start(
            positions[order], blocks[order]
        )
        is_repeated = np.empty(len(order), bool)
        is_repeated[order] = matches_previous | np.roll(matches_previous, -1)
        return scatter_records(
            positions[is_repeated][None], blocks[is_repeated], bucket
        )


@dataclass(frozen=True)
class SuffixSorter:
    """Sorts the ``WANTED`` suffixes of a level of bytes and returns messages addressed to their blocks.

    Each sort processes its buckets in up to ``waves`` sequential ranges, which reduces peak shuffle disk
    usage. Neither ``task_records`` nor ``waves`` affects the results.
    """

    task_records: int = RECORDS_PER_TASK
    waves: int = 2

    def __post_init__(self) -> None:
        require(
            min(self.task_records, self.waves) >= 1,
            "a sort needs a wave and a record per task",
        )

    def repeated(self, level_df: DataFrame, length: int, folder: str) -> DataFrame:
        """Return the position of each ``WANTED`` suffix that shares its first ``length`` bytes with another."""
        prepare_workers(level_df.sparkSession)
        with scratch_folder(level_df.sparkSession) as scratch_dir:
            ranked_df = self._rank_sample(level_df, length, True, scratch_dir)
            return self._sort(ranked_df, NeighbourComparisonSort(length), folder)

    def ranks(
        self, level_df: DataFrame, depth: int, folder: str, of_bytes: bool = True
    ) -> DataFrame:
        """Return each ``WANTED`` suffix's position and rank. Order is only guaranteed to ``depth`` symbols."""
        prepare_workers(level_df.sparkSession)
        if depth <= DIRECT_DEPTH:
            return self._sort(level_df, PrefixNamingSort(depth, sampled=False), folder)
        with scratch_folder(level_df.sparkSession) as scratch_dir:
            return self._sort(
                self._rank_sample(level_df, depth, of_bytes, scratch_dir),
                SuffixMergeSort(),
                folder,
            )

    def _rank_sample(
        self, level_df: DataFrame, depth: int, of_bytes: bool, folder: str
    ) -> DataFrame:
        """Return the level with ranks added for the sampled suffixes needed to sort its ``WANTED`` suffixes."""
        depth = math.ceil(depth / 3)
        blocks_df = level_df.select(*LEVEL_COLUMNS)
        with scratch_folder(level_df.sparkSession) as scratch_dir:
            if of_bytes:
                reduced_df = store(
                    blocks_df.mapInArrow(
                        partial(_name_byte_triples, depth), LEVEL_SCHEMA
                    ),
                    scratch_dir,
                )
            else:
                with scratch_folder(level_df.sparkSession) as names_dir:
                    names_df = self._sort(
                        level_df, PrefixNamingSort(3, sampled=True), names_dir
                    )
                    reduced_df = store(
                        cogroup_block_messages(
                            blocks_df,
                            names_df,
                            partial(_apply_names, depth),
                            LEVEL_SCHEMA,
                        ),
                        scratch_dir,
                    )
            ranks_df = self.ranks(reduced_df, depth, scratch_dir, of_bytes=False)
            return store(
                cogroup_block_messages(
                    blocks_df, ranks_df, partial(_apply_ranks, depth), LEVEL_SCHEMA
                ),
                folder,
            )

    def _sort(self, level_df: DataFrame, sort: Sort, folder: str) -> DataFrame:
        sc = level_df.sparkSession.sparkContext
        blocks_df = level_df.select("block", "cells")
        splitters = sc.broadcast(self._splitters(level_df, sort))
        num_buckets = len(splitters.value.blocks) + 1
        buckets_per_wave = max(
            math.ceil(num_buckets / self.waves), sc.defaultParallelism
        )

        def process_bucket(parcels: pa.Table) -> pa.Table:
            records, blocks = gather_records(parcels)
            require(
                len(blocks) < splitters.value.room,
                "a bucket has more suffixes than it has ranks",
            )
            return pa.table(
                sort.answer(
                    records, blocks, parcels["target"][0].as_py(), splitters.value
                )
            )

        result_dfs = []
        for first_bucket in range(0, num_buckets, buckets_per_wave):
            wave = range(
                first_bucket, min(first_bucket + buckets_per_wave, num_buckets)
            )
            messages_df = blocks_df.mapInArrow(
                partial(_scatter_to_buckets, sort, splitters, wave), MESSAGE_SCHEMA
            )
            num_tasks = min(
                len(wave), max(len(wave) // BUCKETS_PER_TASK, 2 * sc.defaultParallelism)
            )
            result_dfs.append(
                store(
                    group_by_target(messages_df, num_tasks).applyInArrow(
                        process_bucket, MESSAGE_SCHEMA
                    ),
                    folder,
                )
            )
        splitters.unpersist()
        return reduce(DataFrame.union, result_dfs)

    def _splitters(self, level_df: DataFrame, sort: Sort) -> Splitters:
        num_blocks, num_records = level_df.agg(
            F.count("*"), F.ceil(F.sum(sort.count()))
        ).first()
        num_blocks = max(num_blocks, 1)
        num_records = num_records or 1
        num_buckets = min(
            sort_partition_count(level_df.sparkSession, num_records, self.task_records),
            MAX_BUCKETS,
        )
        ranks_per_bucket = 8 * max(num_records // num_buckets, self.task_records, 2**9)

        num_sampled_blocks = min(
            num_blocks, max(MIN_SAMPLED_BLOCKS, int(num_blocks * SAMPLED_SHARE))
        )
        sample_fn = partial(
            _sample_records,
            sort,
            min(
                1.0,
                3
                * SAMPLES_PER_BUCKET
                * num_buckets
                / num_records
                * num_blocks
                / num_sampled_blocks,
            ),
        )
        sample = (
            level_df.where(F.col("block") < num_sampled_blocks)
            .select("block", "cells")
            .mapInArrow(sample_fn, MESSAGE_SCHEMA)
        )
        sample = sample.toArrow() if num_buckets > 1 else []
        if not len(sample):
            empty = np.empty(0, np.int64)
            return Splitters(
                sort.records(np.zeros((3, 1), np.int64), empty),
                empty,
                ranks_per_bucket * num_buckets,
            )
        records, blocks = gather_records(sample)
        splitter_indices = sort.order(records)[
            np.unique(np.arange(1, num_buckets) * len(blocks) // num_buckets)
        ]
        return Splitters(
            records[:, splitter_indices], blocks[splitter_indices], ranks_per_bucket
        )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch | pa.Table],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for block, cells in zip(batch["block"], batch["cells"]):
            yield block.as_py(), unpack_records(cells.as_py())


def _sample_records(
    sort: Sort, share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, cells in _iter_blocks(batches):
        rng = np.random.default_rng(block)
        positions = np.flatnonzero(sort.chosen(cells))
        sample_size = rng.binomial(len(positions), share)
        candidates = sort.can_split(rng.choice(positions, sample_size, replace=False))
        yield scatter_records(
            sort.records(cells, candidates), np.zeros_like(candidates), block
        )


def _scatter_to_buckets(
    sort: Sort, splitters: Broadcast, wave: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    boundaries = splitters.value.records
    min_symbol, max_symbol = np.concatenate([[0], boundaries[0], [2**63 - 1]])[
        [wave.start, wave.stop]
    ]
    for block, cells in _iter_blocks(batches):
        in_range = (
            sort.chosen(cells)
            & (cells[SYMBOL] >= min_symbol)
            & (cells[SYMBOL] <= max_symbol)
        )
        records = sort.records(cells, np.flatnonzero(in_range))
        messages = scatter_records(records, sort.buckets(records, boundaries), block)
        targets = messages["target"].to_numpy()
        yield messages.filter((targets >= wave.start) & (targets < wave.stop))


def _name_byte_triples(
    gap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build reduced strings without sorting, using each byte triple's 24-bit value as its name."""
    for block, cells in _iter_blocks(batches):
        data = np.pad(cells[SYMBOL], (0, 2))
        yield from _build_reduced_string(
            block, cells, data[:-2] << 16 | data[1:-1] << 8 | data[2:], gap
        ).to_batches()


def _apply_names(gap: int, string: pa.Table, parcels: pa.Table) -> pa.Table:
    block, cells = next(_iter_blocks([string]))
    return _build_reduced_string(
        block, cells, _values_by_position(parcels, cells.shape[1]), gap
    )


def _build_reduced_string(
    block: int, cells: np.ndarray, names: np.ndarray, gap: int
) -> pa.Table:
    """Build the next level's string: the names at 1 modulo 3, ``gap`` zeros, then the names at 2 modulo 3.

    The zero padding keeps prefixes in the first half from extending into the second.
    """
    wanted_mask = np.pad(cells[WANTED] != 0, (2, 0))
    needs_rank = wanted_mask[2:] | wanted_mask[1:-1] | wanted_mask[:-2]
    return build_level_row(
        block,
        *(
            np.append(np.pad(row[1::3], (0, gap)), row[2::3])
            for row in (names, needs_rank)
        ),
    )


def _apply_ranks(gap: int, string: pa.Table, parcels: pa.Table) -> pa.Table:
    block, cells = next(_iter_blocks([string]))
    ranks = np.zeros(cells.shape[1], np.int64)
    mod1_ranks, mod2_ranks = ranks[1::3], ranks[2::3]
    reduced_ranks = _values_by_position(
        parcels, len(mod1_ranks) + gap + len(mod2_ranks)
    )
    mod1_ranks[:], mod2_ranks[:] = (
        reduced_ranks[: len(mod1_ranks)],
        reduced_ranks[len(mod1_ranks) + gap :],
    )
    return build_level_row(block, *cells, ranks)


def _values_by_position(parcels: pa.Table, length: int) -> np.ndarray:
    result = np.zeros(length, np.int64)
    if len(parcels):
        positions, values = unpack_records(*parcels["records"].to_pylist())
        result[positions] = values
    return result


def _count_boundaries_below(
    keys: list[np.ndarray], boundaries: list[np.ndarray]
) -> np.ndarray:
    """Count the sorted boundaries that precede each key. All fields must be non-negative."""

    def to_sortable_bytes(fields: list[np.ndarray]) -> np.ndarray:
        return np.stack(fields, axis=1, dtype=">i8").view(f"S{8 * len(fields)}").ravel()

    # Rounding the first two fields into one double is enough to resolve all keys except those near a boundary.
    scale = (
        2.0
        ** int(max(keys[1].max(initial=0), boundaries[1].max(initial=0))).bit_length()
    )
    approx_keys = keys[0] * scale + keys[1]
    approx_boundaries = boundaries[0] * scale + boundaries[1]
    num_ranges = min(len(approx_keys), KEY_RANGES)
    ranges_per_unit = num_ranges / max(
        approx_keys.max(initial=1), approx_boundaries.max(initial=1)
    )
    boundaries_per_range = np.bincount(
        (approx_boundaries * ranges_per_unit).astype(np.intp), minlength=num_ranges + 1
    )
    lookup_table = np.where(
        boundaries_per_range, -1, boundaries_per_range.cumsum()
    ).astype(np.int32)
    counts = lookup_table.take((approx_keys * ranges_per_unit).astype(np.intp)).astype(
        np.int64
    )

    unresolved = np.flatnonzero(counts < 0)
    counts[unresolved] = insertion_points = np.searchsorted(
        approx_boundaries, approx_keys[unresolved]
    )
    tied = unresolved[
        np.append(approx_boundaries, np.inf)[insertion_points]
        == approx_keys[unresolved]
    ]
    counts[tied] = np.searchsorted(
        to_sortable_bytes(boundaries), to_sortable_bytes([key[tied] for key in keys])
    )
    return counts


def _matching_prefix_indices(prefixes: np.ndarray, prefix: np.ndarray) -> np.ndarray:
    """Return the indices of the prefixes equal to ``prefix``."""
    candidates = np.flatnonzero(prefixes[-1] == prefix[-1])
    return candidates[(prefixes[:, candidates] == prefix[:, None]).all(axis=0)]


def _sample_mask(length: int) -> np.ndarray:
    is_sampled = np.ones(length, bool)
    is_sampled[::3] = False
    return is_sampled


def _mod3(positions: np.ndarray) -> np.ndarray:
    positions = positions.astype(np.uint32)
    return (positions - positions // 3 * 3).astype(np.int8)
