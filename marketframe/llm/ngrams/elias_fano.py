"""Elias-Fano encoding of non-decreasing integer sequences.

Each value takes about 2 + log2(max_value / count) bits, and sequences are searched in place.
"""

from collections.abc import Mapping

import numpy as np

_MAX_LOW_BITS = 56


def encode(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
    """Encode a sequence as named arrays, with the low bits packed and the high bits in unary."""
    count = len(values)
    max_value = int(values.max(initial=0))
    width = min(max((max_value // max(count, 1)).bit_length() - 1, 0), _MAX_LOW_BITS)
    low_bits = (values & ((1 << width) - 1)).view(np.uint64)
    bit_offsets = np.arange(count) * width
    word_indices = bit_offsets >> 6
    shifts = (bit_offsets & 63).view(np.uint64)
    low_words = np.zeros(count * width // 64 + 2, "<u8")
    np.add.at(low_words, word_indices, low_bits << shifts)
    np.add.at(low_words[1:], word_indices, low_bits >> 1 >> (63 - shifts))
    high_bits = np.zeros(count + (max_value >> width) + 1, bool)
    high_bits[(values >> width) + np.arange(count)] = True
    return {
        f"{name}.shape": np.array([count, max_value, width]),
        f"{name}.low": low_words.view(np.uint8),
        f"{name}.high": np.packbits(high_bits, bitorder="little"),
    }


class EliasFano:
    """Vectorized reader for a sequence produced by ``encode``.

    The low bits are read in place. The constructor indexes the ones and zeros of the high bits, so
    that a select query on either takes constant time.
    """

    def __init__(self, arrays: Mapping[str, np.ndarray], name: str) -> None:
        _, self._largest, self._width = arrays[f"{name}.shape"].tolist()
        low_bytes = arrays[f"{name}.low"]
        high_bytes = arrays[f"{name}.high"]
        self._low_words = np.ndarray(len(low_bytes) - 7, "<i8", low_bytes, strides=(1,))
        bits = np.unpackbits(high_bytes, bitorder="little").view(bool)
        self._highs = _count_preceding_zeros(bits)
        self._bucket_starts = np.insert(_count_preceding_zeros(~bits), 0, 0)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        return self._highs.take(positions).astype(np.int64) << self._width | self._lows(
            positions
        )

    def successors(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first element >= each value, and whether it matches exactly."""
        high_bits = np.minimum(values, self._largest) >> self._width
        low_bits = values - (high_bits << self._width)
        positions = self._bucket_starts.take(high_bits).astype(np.int64)
        bucket_ends = self._bucket_starts[1:].take(high_bits)

        # Elements with equal high bits form a bucket; binary search their low bits.
        active = np.flatnonzero(positions < bucket_ends)
        start, target = positions.take(active), low_bits.take(active)
        length = bucket_ends.take(active) - start
        while len(active):
            half = length >> 1
            is_in_upper_half = self._lows(start + half) < target
            start += (half + 1) * is_in_upper_half
            length = (length - is_in_upper_half) >> 1
            positions[active] = start
            unfinished = np.flatnonzero(length)
            active, start, length, target = (
                array.take(unfinished) for array in (active, start, length, target)
            )
        return positions, (positions < bucket_ends) & (
            self._lows(positions) == low_bits
        )

    def _lows(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        return self._low_words[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self._width) - 1
        )


def _count_preceding_zeros(bits: np.ndarray) -> np.ndarray:
    """Return the number of zero bits before each set bit."""
    positions = np.flatnonzero(bits)
    return (positions - np.arange(len(positions))).astype(np.min_scalar_type(len(bits)))
