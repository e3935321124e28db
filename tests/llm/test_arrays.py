"""Test the array helpers against plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketframe.llm.arrays import KeyIndex, pack_ints, slice_by_budget, unpack_ints
from marketframe.llm.mapped import mmap_arrays, save_arrays
from marketframe.llm.text import tokenize_alphanumeric, tokenize_whitespace


def words_per_document(words):
    decoded = [
        bytes(words.data[start : start + length]).decode()
        for start, length in zip(words.starts, words.lengths)
    ]
    return [decoded[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉé\x00\x1c\xa0 \t\n\x0b\r😀", max_size=40), max_size=6
    )
)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    words = tokenize_whitespace(pa.array(texts, pa.string()))
    expected = [
        re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("A", "a"))
        for text in texts
    ]
    assert words_per_document(words) == expected
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


def test_tokenize_alphanumeric_ignores_case_and_punctuation_in_any_script():
    words = tokenize_alphanumeric(pa.array(["“ÉTÉ”—n°5, Привет!", None]))
    assert words_per_document(words) == [["été", "n", "5", "привет"], []]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_pack_ints_round_trips(values):
    assert unpack_ints(pack_ints(np.array(values, np.int64))).tolist() == values


@settings(deadline=None)
@given(st.lists(st.integers(-300, 300), unique=True))
def test_key_index_finds_exactly_the_indexed_keys(keys):
    positions = KeyIndex.of(np.array(keys, np.int64)).find(np.arange(-300, 301))
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in range(-300, 301)
    ]


def test_row_over_budget_gets_its_own_slice():
    assert list(slice_by_budget(np.array([2, 2, 9, 1, 3, 1]), 4)) == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_saved_arrays_are_memory_mapped_without_copying(tmp_path):
    path = save_arrays(
        f"file:{tmp_path}", {"numbers": np.arange(10**6), "none": np.empty(0)}
    )
    allocated_before = pa.total_allocated_bytes()
    arrays = mmap_arrays(path)
    assert (arrays["numbers"][-1], len(arrays["none"])) == (999_999, 0)
    assert (
        pa.total_allocated_bytes() - allocated_before < 10_000
        and not arrays["numbers"].flags.owndata
    )
