"""Vectorized tokenization and hashing over UTF-8 buffers, without a Python object per word."""

import sys
import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketframe.llm.arrays import (
    HASH_BASE,
    list_sums,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_UNCLASSIFIED = 255


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from a byte buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class CharacterClassifier:
    """Maps each byte to its character's class, caching the ``classify`` result per character."""

    def __init__(self, classify: Callable[[str], int]) -> None:
        self._classify = classify
        self._ascii = bytes(
            classify(chr(code_point)) for code_point in range(128)
        ) + bytes(128)
        self._known = np.full(sys.maxunicode + 1, _UNCLASSIFIED, np.uint8)

    def of(self, data: np.ndarray) -> np.ndarray:
        """Return the character class of each byte in ``data``, which must be valid UTF-8."""
        classes = np.frombuffer(bytearray(data).translate(self._ascii), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(
            code_points[self._known[code_points] == _UNCLASSIFIED]
        ):
            self._known[code_point] = self._classify(chr(code_point))
        classes[non_ascii] = np.repeat(
            self._known[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return classes


class WordSpans(NamedTuple):
    """The words of a batch of texts as byte ranges in ``data``; ``offsets`` groups them by text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes if given."""
        lengths = (
            np.minimum(self.lengths, prefix_bytes) if prefix_bytes else self.lengths
        )
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_words = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, chunk_counts)
        chunks = uint64_view[self.starts[word_indices] + chunk_offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
        hashes[long_words] += list_sums(
            mix64(mix64(chunks) + chunk_offsets.view(np.uint64)),
            lengths_to_offsets(chunk_counts),
        )
        return mix64(hashes + lengths.view(np.uint64))


def tokenize_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, lowercasing only A-Z."""
    data, offsets = to_utf8_buffer(_append_space(pc.ascii_lower(texts)))
    return _find_word_spans(data, offsets, (data != 0x20) & (data - 0x09 > 0x0D - 0x09))


def tokenize_alphanumeric(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase runs of Unicode letters, marks and digits, without punctuation."""
    data, offsets = to_utf8_buffer(_append_space(pc.utf8_lower(texts)))
    classifier = CharacterClassifier(
        lambda char: unicodedata.category(char)[0] in "LMN"
    )
    return _find_word_spans(data, offsets, classifier.of(data).view(bool))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes at each position, truncated at the array end."""
    combined = hashes.copy()
    for shift in range(1, width):
        combined *= HASH_BASE
        combined[:-shift] += hashes[shift:]
    return mix64(combined)


def _append_space(texts: pa.Array) -> pa.Array:
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    return pc.binary_join_element_wise(texts, empty, space)


def _find_word_spans(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> WordSpans:
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = boundaries[::2].copy()
    return WordSpans(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, offsets)
    )
