"""Exact BPE merging: repeatedly merge the lowest-ranked pair, leftmost first, until none remain."""

import heapq

import numpy as np

from marketframe.llm.arrays import KeyIndex, lengths_to_offsets

# Words are bucketed by these lengths for vectorized merging; longer words each use a heap.
_PADDED_WIDTHS = (8, 12, 16, 32, 128)

_REMOVED_ID = -1


class BpeMerger:
    """Applies BPE ``merges``, given as (left ID, right ID, merged ID) rows in priority order."""

    def __init__(self, merges: np.ndarray, byte_ids: np.ndarray) -> None:
        self._pairs = KeyIndex.of(_pair_keys(merges[:, 0], merges[:, 1]))
        self._results = merges[:, 2].astype(np.int32)
        self._byte_ids = byte_ids
        self._rank_of: dict[int, int] = {}

    def merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of words, returning flat token IDs and per-word offsets."""
        ids = self._byte_ids.take(data)
        lengths = np.diff(offsets)
        ranks = np.append(
            self._ranks(ids[:-1], ids[1:]), self._ranks([_REMOVED_ID], [_REMOVED_ID])
        )
        ranks[offsets[1:] - 1] = ranks[-1]
        buckets = np.searchsorted(_PADDED_WIDTHS, lengths)
        for bucket, width in enumerate(_PADDED_WIDTHS):
            word_indices = np.flatnonzero(buckets == bucket)
            mask = np.arange(width + 1) < lengths[word_indices, None]
            positions = (offsets[word_indices, None] + np.arange(width + 1))[mask]
            padded_ids = np.full(mask.shape, _REMOVED_ID)
            padded_ranks = np.full(mask.shape, ranks[-1])
            padded_ids[mask], padded_ranks[mask] = ids[positions], ranks[positions]
            self._merge_rows(padded_ids, padded_ranks)
            ids[positions] = padded_ids[mask]
        for word_index in np.flatnonzero(buckets == len(_PADDED_WIDTHS)):
            span = slice(offsets[word_index], offsets[word_index + 1])
            ids[span] = self._merge_long(ids[span].tolist())
        return ids[ids != _REMOVED_ID], lengths_to_offsets(ids != _REMOVED_ID)[offsets]

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair. Pairs with no merge rule rank last."""
        return self._pairs.find(_pair_keys(left_ids, right_ids)).view(np.uint32)

    def _merge_rows(self, padded_ids: np.ndarray, padded_ranks: np.ndarray) -> None:
        """Merge in place, one pair per row per iteration. Each row must end in a padding cell."""
        ids = padded_ids.ravel()
        ranks = padded_ranks.ravel()
        next_pos = np.arange(1, len(ids) + 1)
        prev_pos = np.arange(-1, len(ids) - 1)
        rows = np.arange(len(padded_ids))
        while len(rows):
            left = rows * padded_ids.shape[1] + padded_ranks.take(rows, axis=0).argmin(
                axis=1
            )
            can_merge = ranks[left] < len(self._results)
            rows, left = rows[can_merge], left[can_merge]
            right, previous = next_pos[left], prev_pos[left]
            following = next_pos[right]
            merged = self._results.take(ranks[left])
            ids[left], ids[right], ranks[right] = (
                merged,
                _REMOVED_ID,
                len(self._results),
            )
            next_pos[left], prev_pos[following] = following, left
            ranks[left] = self._ranks(merged, ids[following])
            ranks[previous] = self._ranks(ids[previous], merged)

    def _merge_long(self, word: list[int]) -> list[int]:
        """Merge a single long word in O(n log n) using a heap."""
        if not self._rank_of:
            self._rank_of = {
                key: rank for rank, key in enumerate(self._pairs.keys.tolist())
            }
        ids = [*word, _REMOVED_ID]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(word)))

        def rank_at(left: int) -> int | None:
            return (
                None
                if left < 0
                else self._rank_of.get(ids[left] << 32 | ids[next_pos[left]])
            )

        heap = [
            (rank, left)
            for left in range(len(word))
            if (rank := rank_at(left)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = heapq.heappop(heap)
            if rank_at(left) == rank:
                right = next_pos[left]
                ids[left], ids[right] = int(self._results[rank]), _REMOVED_ID
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for pos in (prev_pos[left], left):
                    if (rank := rank_at(pos)) is not None:
                        heapq.heappush(heap, (rank, pos))
        return ids[:-1]


def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return np.asarray(left_ids, np.int64) << 32 | right_ids
