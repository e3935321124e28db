"""Byte-level BPE tokenization with a precompiled lexicon of frequent corpus words."""

from marketframe.llm.bpe.codec import Codec, Vocabulary, load_vocabulary
from marketframe.llm.bpe.jobs import (
    Tokenizer,
    compile_lexicon,
    decode_ids,
    encode_texts,
)

__all__ = [
    "Codec",
    "Tokenizer",
    "Vocabulary",
    "compile_lexicon",
    "decode_ids",
    "encode_texts",
    "load_vocabulary",
]
