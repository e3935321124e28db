"""Pre-tokenize text into words. Byte-level BPE merges never cross word boundaries.

A word is an English contraction suffix; a run of letters, digits or other symbols with an optional
leading space; or a run of whitespace.
"""

import re
from collections.abc import Iterable

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from marketframe.llm.arrays import run_start_mask, concat_ranges
from marketframe.llm.text import CharacterClassifier

_LETTER, _DIGIT, _SIGN, _SPACE = range(4)

# Contraction suffixes, each of which forms one word with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class WordSplitter:
    """A vectorized pre-tokenizer for batches of texts. Each special token is a single word."""

    def __init__(self, special_tokens: Iterable[bytes]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._classes = CharacterClassifier(_classify)

    def boundaries(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the words in ``data``, a superset of the text ``offsets``."""
        special_spans = self._find_specials(data, offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[special_spans] = True
        classes = self._classes.of(data)
        is_start = is_hard_boundary | np.append(run_start_mask(classes), True)

        # The last character of a whitespace run prefixes the next word if it is a space;
        # otherwise it is a separate word.
        is_space = classes == _SPACE
        last_space = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
        )
        is_start[last_space + 1] = data[last_space] != ord(" ")
        while (is_continuation := (data[last_space] & 0xC0) == 0x80).any():
            last_space -= is_continuation
        is_start[last_space] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + step]]
                matches = matches[data[matches + step] == letter]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True

        is_start[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return np.flatnonzero(is_start)

    def _find_specials(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        spans = [
            match.span()
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
            for match in self._special.finditer(data.data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _classify(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE
