"""NumPy utilities for hashing, sorting and range operations within a task. Integers are 64-bit."""

from functools import lru_cache

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
SECOND_MULTIPLIER = 0x94D049BB133111EB


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixer. Every output bit depends on every input bit."""
    bits = values.view(np.uint64) + GOLDEN
    bits ^= bits >> 30
    bits *= FIRST_MULTIPLIER
    bits ^= bits >> 27
    bits *= SECOND_MULTIPLIER
    bits ^= bits >> 31
    return bits.view(np.int64)


def combine(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine several values into one order-sensitive hash."""
    result = mix_hash(first)
    for other in others:
        result = mix_hash(result + other)
    return result


class RangeHasher:
    """Polynomial rolling hash over a sequence of pre-hashed integers, with O(1) range queries."""

    def __init__(self, values: np.ndarray, base: int = FIRST_MULTIPLIER) -> None:
        self._sums = sizes_to_offsets(values * _powers(base, len(values)))
        self._undo = _powers(pow(base, -1, 2**64), len(values))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each ``[start, end)`` range. Ranges must be non-empty."""
        return (self._sums[ends] - self._sums[starts]) * self._undo[starts]

    def sliding(self, window_size: int) -> np.ndarray:
        """Return the hash of every sliding window of the given size."""
        hashes = self._sums[window_size:] - self._sums[:-window_size]
        hashes *= self._undo[: len(hashes)]
        return hashes


class HashTable:
    """Static open-addressing hash table of distinct keys, with vectorised lookups."""

    def __init__(self, keys: np.ndarray) -> None:
        self._bits = max((8 * len(keys)).bit_length(), 4)
        self._keys = np.append(keys, 0)
        self._slots = np.full(1 << self._bits, -1, np.int32)
        pending = np.arange(len(keys))
        slots = self._first_slot(keys)
        while len(pending):
            is_empty = self._slots[slots] < 0
            self._slots[slots[is_empty]] = pending[is_empty]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the original key array, or -1 if it is missing."""
        slots = self._first_slot(keys)
        indices = self._slots[slots]
        pending = np.flatnonzero(indices >= 0)
        while len(pending := pending[self._keys[indices[pending]] != keys[pending]]):
            slots[pending] = (slots[pending] + 1) % len(self._slots)
            indices[pending] = self._slots[slots[pending]]
            pending = pending[indices[pending] >= 0]
        return indices

    def _first_slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN >> 64 - self._bits).view(np.int64)


def argsort_columns(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by several integer columns, with the first as primary key.

    NumPy's ``sort`` is several times faster than ``argsort``, so this uses an LSD radix sort. The
    significant bits of each column are concatenated and split into digits that leave room for a row
    index. Each pass packs the index into the digit's low bits and sorts the packed values.
    """
    row_indices = np.arange(len(columns[0]))
    if len(row_indices) < 2:
        return row_indices
    index_bits = (len(row_indices) - 1).bit_length()
    digits, free_bits, digit_bits = [], 0, 64 - index_bits
    for column in reversed(columns):
        deltas = (column - column.min()).view(np.uint64)
        num_bits = int(deltas.max()).bit_length()
        if free_bits and num_bits:
            digits[-1] |= deltas << 64 - free_bits
        digits += [
            (deltas >> shift if shift else deltas) << index_bits
            for shift in range(free_bits, num_bits, digit_bits)
        ]
        free_bits = (free_bits - num_bits) % digit_bits
    order = row_indices
    for digit in digits:
        keys = digit if order is row_indices else digit.take(order)
        keys |= row_indices.view(np.uint64)
        if digit is digits[-1] and free_bits >= 32:
            keys = keys.astype(np.uint32)
        keys.sort()
        keys &= (1 << index_bits) - 1
        permutation = keys.astype(np.uint64, copy=False).view(np.int64)
        order = permutation if order is row_indices else order.take(permutation)
    return order


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def owners(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, "right") - 1


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64)).view(np.int64)
