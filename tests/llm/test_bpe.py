"""Test the BPE implementation against the ``tokenizers`` library."""

import os
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from marketframe.llm.arrays import to_list_array
from marketframe.llm.bpe import (
    Codec,
    Tokenizer,
    compile_lexicon,
    decode_ids,
    encode_texts,
    load_vocabulary,
)
from marketframe.llm.bpe.codec import DEFAULT_TOKENIZER_FILE
from marketframe.llm.bpe.transducer import Transducer
from marketframe.llm.text import to_utf8_buffer
from tests.llm.support import documents, random_text, with_clashing_columns


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )


@pytest.fixture(scope="module")
def codec():
    return Codec(load_vocabulary())


def reference_token_ids(reference_tokenizer, texts):
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@settings(deadline=None, max_examples=60)
@given(texts=st.lists(st.text(), min_size=1, max_size=5))
def test_encoding_matches_reference_and_round_trips(library, codec, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference_token_ids(library, texts)
    assert codec.decode(ids) == texts


def test_contractions_whitespace_special_tokens_and_long_words_match_reference(
    library, codec
):
    fragments = [
        *"aSle' \n\t\xa0　\x85\x1cé1٣!😀",
        "'s",
        "'re",
        "'ll",
        "<|",
        "<|endoftext|>",
    ]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    texts += [
        "<|endof",
        "text|>",
        "ab" * 20_000,
        " " * 999,
        random_text(0, 500).replace(" ", ""),
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_decoding_partial_utf8_characters_matches_reference(library, codec):
    id_lists = np.random.default_rng(0).integers(0, 300, (200, 6)).tolist() + [
        [60_000, 262],
        [],
    ]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert codec.decode(pa.array([*id_lists, None, [None, 262]])) == [
        *expected,
        "",
        " the",
    ]


@settings(deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=1), st.lists(st.integers(0, 2), min_size=1)),
    st.lists(st.text("abc", min_size=1)),
)
def test_transducer_translates_exactly_the_lexicon_words(lexicon, extra_words):
    transducer = Transducer.compile(
        {word.encode(): ids for word, ids in lexicon.items()}
    )
    words = [*lexicon, *extra_words]
    result = to_list_array(
        *transducer.translate(*to_utf8_buffer(pa.array(words, pa.string())))
    )
    assert result.to_pylist() == [lexicon.get(word, []) for word in words]


def test_transducer_shares_common_suffixes():
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"ed": 8, b"ing": 9}
    lexicon = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    assert len(Transducer.compile(lexicon).keys) == len(
        "w t alk ed ing".replace(" ", "")
    )


@pytest.mark.parametrize("packed", [False, True])
def test_dataframe_round_trips_with_partial_lexicon(spark, library, packed):
    rows = [
        (0, random_text(0, 50_000)),
        *[(1, "a<|endoftext|>")] * 2,
        (2, ""),
        (None, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    tokenizer = compile_lexicon(docs, Tokenizer.of(spark), words=500)
    result = decode_ids(
        encode_texts(docs, tokenizer, packed), tokenizer, keep_ids=True
    ).collect()
    expected = reference_token_ids(library, [text for _, text in rows])
    assert result == [
        (
            doc_id,
            len(ids),
            np.array(ids, "<u4").tobytes() if packed else ids,
            text or "",
        )
        for (doc_id, text), ids in zip(rows, expected)
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
