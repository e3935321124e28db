"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from typing import NamedTuple

import numpy as np

from marketframe.llm.arrays import HASH_BASE, lengths_to_offsets, search_sorted_keys


class Tile(NamedTuple):
    """A match of ``length`` tokens at ``item_start`` in the item and at ``start`` in the text."""

    item_start: int
    start: int
    length: int


class _TokenSequence:
    """A sequence of token hashes, with a mask marking the tokens already covered by tiles."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        powers, self._inverses = (
            np.cumprod(
                np.full(len(tokens), pow(HASH_BASE, exponent, 1 << 64), np.uint64)
            )
            for exponent in (1, -1)
        )
        self._running = np.insert(np.cumsum(tokens.view(np.uint64) * powers), 0, 0)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and Karp-Rabin hash of every unmarked window of ``length`` tokens."""
        marked_prefix_sums = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(
            marked_prefix_sums[length:] == marked_prefix_sums[:-length]
        )
        window_sums = self._running[starts + length] - self._running[starts]
        return starts, window_sums * self._inverses[starts]


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked tokens, down to length ``min_match``.

    Tiles never overlap and may appear in any order in either sequence. Ties are broken by the
    earliest position in ``item``, then the earliest position in ``text``.
    """
    item_seq = _TokenSequence(item)
    text_seq = _TokenSequence(text)
    tiles: list[Tile] = []
    length = min(len(item), len(text))
    while (
        length := _longest_match_length(item_seq, text_seq, min_match, length)
    ) >= min_match:
        tiles += _mark_tiles(item_seq, text_seq, length)
        length -= 1
    return tiles


def _longest_match_length(
    item_seq: _TokenSequence, text_seq: _TokenSequence, min_length: int, max_length: int
) -> int:
    """Binary search the match length, trying the maximum first as most copies are verbatim."""
    low = min_length - 1
    length = min(max_length, np.count_nonzero(~item_seq.marked))
    high = length
    while low < high:
        item_hashes = np.sort(item_seq.windows(length)[1])
        if (search_sorted_keys(item_hashes, text_seq.windows(length)[1]) >= 0).any():
            low = length
        else:
            high = length - 1
        length = (low + high + 1) // 2
    return int(low)


def _mark_tiles(
    item_seq: _TokenSequence, text_seq: _TokenSequence, length: int
) -> list[Tile]:
    text_starts, text_hashes = text_seq.windows(length)
    order = np.argsort(text_hashes, kind="stable")
    item_starts, item_hashes = item_seq.windows(length)
    lower_bounds, upper_bounds = (
        np.searchsorted(text_hashes[order], item_hashes, side)
        for side in ("left", "right")
    )
    tiles = []
    for index in np.flatnonzero(lower_bounds < upper_bounds):
        item_span = slice(item_starts[index], item_starts[index] + length)
        if item_seq.marked[item_span].any():
            continue
        for start in text_starts[order[lower_bounds[index] : upper_bounds[index]]]:
            text_span = slice(start, start + length)
            if (
                not text_seq.marked[text_span].any()
                and (item_seq.tokens[item_span] == text_seq.tokens[text_span]).all()
            ):
                item_seq.marked[item_span] = text_seq.marked[text_span] = True
                tiles.append(Tile(int(item_span.start), int(start), length))
                break
    return tiles
