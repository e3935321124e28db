"""A minimal acyclic finite-state transducer (FST) that maps words to token IDs.

Each arc consumes one byte and emits zero or more IDs. IDs are emitted on the earliest arc where all
words through it agree, and equivalent states are merged, so words share both prefixes and suffixes
(Mihov and Maurel, 2001). The last byte of a word uses a distinct label, which removes the need for
final outputs.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

from marketframe.llm.arrays import KeyIndex, lengths_to_offsets, concat_ranges

_LAST = 256
_LABELS = 512

_TokenIds = tuple[int, ...]


class Transducer(NamedTuple):
    """An FST stored as flat arc arrays keyed by state and label. The start state is last."""

    keys: np.ndarray
    slots: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, Sequence[int]]) -> "Transducer":
        """Build the minimal transducer that maps each non-empty word to its token IDs."""
        states: dict[tuple, int] = {(): 0}

        def build(
            entries: list[tuple[_TokenIds, _TokenIds]], depth: int
        ) -> tuple[_TokenIds, int]:
            """Return the entries' common output prefix and the state that emits the remainder."""
            if depth == len(entries[0][0]):
                return entries[0][1], 0
            branches = [
                (label, *build(list(group), depth + 1))
                for label, group in groupby(entries, lambda entry: entry[0][depth])
            ]
            prefix = _common_prefix([ids for _, ids, _ in branches])
            arcs = tuple(
                (label, ids[len(prefix) :], state) for label, ids, state in branches
            )
            return prefix, states.setdefault(
                arcs if depth else tuple(branches), len(states)
            )

        if lexicon:
            labeled = (
                ((*w[:-1], w[-1] + _LAST), tuple(ids)) for w, ids in lexicon.items()
            )
            build(sorted(labeled), 0)
        arcs = [
            (state, *arc) for state_arcs, state in states.items() for arc in state_arcs
        ]
        keys = np.array(
            [state * _LABELS + label for state, label, _, _ in arcs], np.int64
        )
        return cls(
            *KeyIndex.of(keys),
            targets=np.array([target for *_, target in arcs], np.int32),
            output_offsets=lengths_to_offsets(
                [len(ids) for _, _, ids, _ in arcs]
            ).astype(np.int32),
            outputs=np.array(
                [token for _, _, ids, _ in arcs for token in ids], np.int32
            ),
        )

    def translate(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up non-empty words, returning token IDs and offsets. Unknown words get no IDs."""
        index = KeyIndex(self.keys, self.slots)
        labels = data.astype(np.int16)
        labels[offsets[1:] - 1] += _LAST
        arc_by_byte = np.full(len(data), -1, np.int32)
        cursors = offsets[:-1]
        states = np.full(
            len(cursors), self.keys[-1] // _LABELS if len(self.keys) else 0
        )
        while len(cursors):
            input_labels = labels.take(cursors)
            arcs = arc_by_byte[cursors] = index.find(states * _LABELS + input_labels)
            active = np.flatnonzero((arcs >= 0) & (input_labels < _LAST))
            cursors = cursors[active] + 1
            states = self.targets.take(arcs[active]).astype(np.int64)

        is_known = arc_by_byte[offsets[1:] - 1] >= 0
        arcs = arc_by_byte[np.repeat(is_known, np.diff(offsets))]
        starts = self.output_offsets.take(arcs)
        counts = self.output_offsets[1:].take(arcs) - starts
        word_offsets = lengths_to_offsets(counts)[
            lengths_to_offsets(np.diff(offsets) * is_known)
        ]
        emitting = np.flatnonzero(counts)
        return (
            self.outputs.take(concat_ranges(starts[emitting], counts[emitting])),
            word_offsets,
        )


def _common_prefix(sequences: list[_TokenIds]) -> _TokenIds:
    lowest, highest = min(sequences), max(sequences)
    length = next(
        (i for i, token in enumerate(lowest) if token != highest[i]), len(lowest)
    )
    return lowest[:length]
