"""Encode and decode batches of texts with a byte-level BPE vocabulary."""

import json
import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketframe.llm.arrays import from_lists, to_list_array
from marketframe.llm.bpe.merging import BpeMerger
from marketframe.llm.bpe.splitter import WordSplitter
from marketframe.llm.bpe.transducer import Transducer
from marketframe.llm.text import to_binary_array, to_utf8_buffer

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"


class Vocabulary(NamedTuple):
    """Token bytes indexed by ID, merge rules in ``BpeMerger`` format, and special token IDs."""

    pieces: list[bytes]
    merges: np.ndarray
    specials: dict[bytes, int]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a vocabulary from a Hugging Face ``tokenizers`` JSON file.

    ``path`` defaults to ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``. Raises ``ValueError``
    if the file is not a plain byte-level BPE tokenizer.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    spec = json.loads(file.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")

    # The file stores printable bytes as is and maps the rest to code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 0x100))
    ids = spec["model"]["vocab"]
    specials = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }
    pieces = {token_id: text for text, token_id in specials.items()}
    for text, token_id in ids.items():
        if token_id not in pieces:
            pieces[token_id] = text.translate(byte_decoder).encode("latin-1")
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs]).reshape(-1, 3)
    return Vocabulary(
        [pieces.get(i, b"") for i in range(max(pieces) + 1)], merges, specials
    )


class Codec:
    """Encodes each distinct word in a batch by lexicon lookup, falling back to exact BPE merges."""

    def __init__(
        self, vocabulary: Vocabulary, lexicon: Transducer | None = None
    ) -> None:
        byte_ids = {
            piece: i for i, piece in enumerate(vocabulary.pieces) if len(piece) == 1
        }
        self._merger = BpeMerger(
            vocabulary.merges, np.int32([byte_ids[b] for b in sorted(byte_ids)])
        )
        self._lexicon = lexicon or Transducer.compile({})
        self._specials = vocabulary.specials
        self._splitter = WordSplitter(vocabulary.specials)
        self._pieces = pa.array([*vocabulary.pieces, b""], pa.large_binary())

    def words(self, texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Pre-tokenize texts, returning a flat array of words and each text's offset into it."""
        data, offsets = to_utf8_buffer(texts)
        boundaries = self._splitter.boundaries(data, offsets)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, treating null texts as empty."""
        words, word_offsets = self.words(texts)
        dict_array = words.dictionary_encode()
        ids, id_offsets = from_lists(
            self.encode_words(dict_array.dictionary).take(dict_array.indices)
        )
        return to_list_array(ids, id_offsets[word_offsets])

    def encode_words(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the token IDs of each word."""
        lexicon_ids = to_list_array(*self._lexicon.translate(*to_utf8_buffer(words)))
        miss_indices = np.flatnonzero(lexicon_ids.value_lengths().to_numpy() == 0)
        missed_words = words.take(miss_indices)
        merged_ids = to_list_array(*self._merger.merge(*to_utf8_buffer(missed_words)))
        special_ids = pa.array(
            [[token] for token in self._specials.values()], lexicon_ids.type
        )
        special_indices = pc.index_in(
            missed_words, pa.array(list(self._specials), words.type)
        )

        take_indices = np.arange(len(lexicon_ids))
        fallback_indices = pc.coalesce(
            special_indices, len(special_ids) + np.arange(len(miss_indices))
        )
        take_indices[miss_indices] = len(lexicon_ids) + fallback_indices.to_numpy()
        return pa.concat_arrays([lexicon_ids, special_ids, merged_ids]).take(
            take_indices
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of IDs, skipping null and unknown IDs. Invalid UTF-8 becomes U+FFFD."""
        tokens, offsets = from_lists(ids)
        unknown_id = len(self._pieces) - 1
        tokens = np.where(
            (tokens >= 0) & (tokens < unknown_id), tokens, unknown_id
        ).astype(np.int32)
        data, piece_offsets = to_utf8_buffer(self._pieces.take(tokens))
        texts = to_binary_array(data, piece_offsets[offsets])
        return [text.decode(errors="replace") for text in texts.to_pylist()]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type", "BPE") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not spec.get("normalizer")
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )
