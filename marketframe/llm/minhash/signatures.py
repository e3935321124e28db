"""Compute and compare shingle sets and their MinHash signatures."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa

from marketframe.llm.arrays import (
    HASH_BASE,
    run_start_mask,
    list_sums,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    remaining_lengths,
    slice_by_budget,
)
from marketframe.llm.text import tokenize_whitespace

_SKETCH_BITS = 4
_SHINGLE_CHUNK_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and operations for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their sets of ``shingle_words``-word
    shingles is at least ``threshold``. The false negative probability is below ``miss_chance`` for
    a pair exactly at the threshold, and far lower for more similar pairs. ``coordinates`` is the
    signature length and must be a multiple of 32.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 128
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if self.coordinates % 32 or not 0 < self.threshold <= 1 or self.min_matches < 1:
            raise ValueError(f"{self} cannot find its pairs")

    @property
    def min_matches(self) -> int:
        """The minimum number of matching coordinates for two signatures to be a candidate pair."""
        n, p = self.coordinates, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_chance for probability in binomial_cdf)

    @property
    def prefix_length(self) -> int:
        """The prefix length at which a candidate pair must share a token, under any global order."""
        return self.coordinates - self.min_matches + 1

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets."""
        words = tokenize_whitespace(texts)
        hashes = words.hashes()
        n_remaining = remaining_lengths(words.offsets)
        shingles = hashes.copy()
        for step in range(1, self.shingle_words):
            shingles *= HASH_BASE
            shingles[:-step] += hashes[step:] * (n_remaining[:-step] > step)
        is_shingle = n_remaining >= self.shingle_words
        is_shingle[_nonempty_starts(words.offsets)] = True
        shingles = mix64(shingles[is_shingle])
        offsets = lengths_to_offsets(is_shingle)[words.offsets]

        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_first_occurrence = run_start_mask(shingles)
        is_first_occurrence[_nonempty_starts(offsets)] = True
        return (
            shingles[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of tokens per set. Each token hashes a coordinate and its minimum value."""
        coordinates = np.arange(1, self.coordinates + 1, dtype=np.uint64)
        multipliers = mix64(coordinates) | 1
        min_hashes = np.zeros((self.coordinates, len(offsets) - 1), np.uint64)
        sizes = np.diff(offsets)
        for start, end in slice_by_budget(sizes, _SHINGLE_CHUNK_SIZE):
            nonempty_sets = start + np.flatnonzero(sizes[start:end])
            values, set_starts = (
                shingles[offsets[start] : offsets[end]],
                offsets[nonempty_sets] - offsets[start],
            )
            permuted = np.empty_like(values)
            min_hashes[:, nonempty_sets] = [
                np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), set_starts
                )
                for multiplier in multipliers
            ]
        return mix64(np.ascontiguousarray(min_hashes.T) + coordinates * HASH_BASE)

    @staticmethod
    def sketches(signatures: np.ndarray) -> np.ndarray:
        """Pack the lowest bits of each token into bit planes (b-bit MinHash).

        Equal tokens always match on these bits, while different tokens rarely do.
        """
        low_bytes = signatures.astype(np.uint8)
        bit_planes = [
            np.packbits(low_bytes & (1 << bit), axis=1) for bit in range(_SKETCH_BITS)
        ]
        return np.hstack(bit_planes).view(np.uint32)

    def candidates(
        self,
        sketches: np.ndarray,
        sizes: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Compare the sketch of each row ``i`` with the ``counts[i]`` rows starting at ``starts[i]``.

        Yields the pairs that have at least ``min_matches`` collisions and whose set sizes can meet
        the threshold, in row order and in bounded batches.
        """
        bit_planes = np.ascontiguousarray(sketches.T)
        max_mismatches = self.coordinates - self.min_matches
        for start, end in slice_by_budget(counts, _PAIR_BATCH_SIZE):
            batch_counts = counts[start:end]
            rows = np.repeat(np.arange(start, end), batch_counts)
            other_rows = concat_ranges(starts[start:end], batch_counts)
            diff_bits = np.repeat(
                bit_planes[:, start:end], batch_counts, axis=1
            ) ^ bit_planes.take(other_rows, axis=1)
            diff_by_plane = diff_bits.reshape(
                _SKETCH_BITS, self.coordinates // 32, len(rows)
            )
            mismatches = np.bitwise_count(np.bitwise_or.reduce(diff_by_plane)).sum(
                0, dtype=np.uint16
            )
            rows = rows[mismatches <= max_mismatches]
            other_rows = other_rows[mismatches <= max_mismatches]
            row_sizes = sizes[rows]
            other_sizes = sizes[other_rows]
            passes_size_filter = self._reaches(
                np.minimum(row_sizes, other_sizes), np.maximum(row_sizes, other_sizes)
            )
            yield rows[passes_size_filter], other_rows[passes_size_filter]

    def confirms(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        row: int,
        other_rows: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the ``other_rows`` whose exact similarity to ``row`` meets the threshold.

        The shingle set of ``row`` must be non-empty.
        """
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        other_sizes = offsets[other_rows + 1] - offsets[other_rows]
        other_shingles = shingles[concat_ranges(offsets[other_rows], other_sizes)]
        is_shared = (
            row_shingles.take(row_shingles.searchsorted(other_shingles), mode="clip")
            == other_shingles
        )
        intersection_sizes = list_sums(is_shared, lengths_to_offsets(other_sizes))
        return self._reaches(
            intersection_sizes, len(row_shingles) + other_sizes - intersection_sizes
        )

    def _reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return numerator * threshold.denominator >= denominator * threshold.numerator


def _nonempty_starts(offsets: np.ndarray) -> np.ndarray:
    return offsets[:-1][np.diff(offsets) > 0]
