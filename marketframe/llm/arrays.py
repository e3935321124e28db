"""NumPy helpers for ragged arrays, stored as a flat values array and an offsets array."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Fibonacci hashing multiplier: the odd integer nearest to 2**64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def remaining_lengths(offsets: np.ndarray) -> np.ndarray:
    """Return the number of elements from each value to the end of its list, inclusive."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list. Empty lists sum to zero."""
    is_nonempty = np.diff(offsets) > 0
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def slice_by_budget(weights: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges whose total weight is at most ``budget``.

    A row that exceeds the budget gets its own range.
    """
    totals = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            start + 1, int(np.searchsorted(totals, totals[start] + budget, "right")) - 1
        )
        yield start, end
        start = end


def search_sorted_keys(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the position of each query in ``sorted_keys``, or -1 if not found."""
    if not len(sorted_keys):
        return np.full(len(queries), -1)
    positions = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    return np.where(sorted_keys[positions] == queries, positions, -1)


class KeyIndex(NamedTuple):
    """An open-addressing hash table that maps distinct 64-bit keys to their positions."""

    keys: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "KeyIndex":
        """Index ``keys`` using linear probing, with a load factor of at most 0.25."""
        index = cls(keys, np.full(4 << len(keys).bit_length(), -1, np.int32))
        pending = np.arange(len(keys))
        probes = index._home(keys)
        while len(pending):
            is_free = index.slots[probes] < 0
            index.slots[probes[is_free]] = pending[is_free]
            collided = index.slots[probes] != pending
            pending = pending[collided]
            probes = (probes[collided] + 1) % len(index.slots)
        return index

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the position of each query key, or -1 if not found."""
        probes = self._home(queries)
        positions = self.slots.take(probes)
        pending = np.flatnonzero(positions >= 0)
        while len(
            pending := pending[self.keys.take(positions[pending]) != queries[pending]]
        ):
            probes[pending] += 1
            positions[pending] = self.slots.take(probes[pending], mode="wrap")
            pending = pending[positions[pending] >= 0]
        return positions

    def _home(self, keys: np.ndarray) -> np.ndarray:
        shift = 65 - len(self.slots).bit_length()
        return (keys.view(np.uint64) * HASH_BASE >> shift).view(np.int64)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array, reinterpreting uint64 hashes as signed longs for Spark."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list array to values and offsets, treating null lists as empty."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def pack_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers to roughly their entropy to reduce shuffle size.

    Values are split into byte planes so that the mostly zero high-order bytes compress well.
    """
    downcast = values.astype(
        np.min_scalar_type(values.max(initial=0)).newbyteorder("<")
    ).ravel()
    planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T.copy()
    codec = pa.Codec("zstd", compression_level=1)
    header = np.array(planes.shape, "<u4").tobytes()
    return header + b"".join(codec.compress(plane, asbytes=True) for plane in planes)


def unpack_ints(packed: bytes) -> np.ndarray:
    """Decompress ``pack_ints`` output into a flat array of the smallest unsigned type that fits."""
    width, length = np.frombuffer(packed, "<u4", 2).tolist()
    planes = np.frombuffer(
        pa.Codec("zstd").decompress(packed[8:], width * length), np.uint8
    )
    return np.stack(planes.reshape(width, length), axis=1).view(f"<u{width}").ravel()
