"""Train an n-gram language model on the training texts and score texts with it.

N-grams are not pruned, so the model grows with the corpus and may not fit on one machine. It is
sharded by a hash of each n-gram's first two words, which also reduces skew from frequent words.
Each block of texts emits one message per shard with its distinct n-grams and their counts. The same
messages are used both to build the shard's trie and to query it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from marketframe.llm.arrays import (
    HASH_BASE,
    run_start_mask,
    from_lists,
    list_sums,
    lengths_to_offsets,
    pack_ints,
    run_offsets,
    unpack_ints,
)
from marketframe.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_cogroups,
    map_stream,
    select_id_and_text,
)
from marketframe.llm.joins import materialize_to_parquet
from marketframe.llm.mapped import mmap_arrays, create_model_dir, save_arrays
from marketframe.llm.messages import assign_buckets
from marketframe.llm.ngrams.trie import (
    PRIOR_STRENGTH,
    PROBABILITY_CODEBOOK,
    Trie,
    build_trie,
)
from marketframe.llm.ngrams.vocabulary import (
    Unigrams,
    Vocabulary,
    build_vocabulary,
    encode_blocks,
    build_word_blocks,
)

TOKENS_PER_PART = 1 << 20

_LOOKUP_CHUNK_SIZE = 1 << 14


@dataclass(frozen=True)
class NgramModel:
    """A vocabulary and a materialized table mapping each ``shard`` to its trie file ``path``."""

    order: int
    vocabulary: Vocabulary
    n_shards: int
    tries: DataFrame


def train_model(
    docs: DataFrame,
    order: int = 3,
    part_tokens: int = TOKENS_PER_PART,
    folder: str | None = None,
) -> NgramModel:
    """Count the n-grams of all texts and write the tries to ``folder``. ``order`` must be >= 2.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended.
    ``part_tokens`` controls the amount of work per task and does not affect scores.
    """
    model, *_ = _train(docs, lit(True), order, part_tokens, folder)
    return replace(model, tries=materialize_to_parquet(model.tries))


def score_texts(
    docs: DataFrame, model: NgramModel, part_tokens: int = TOKENS_PER_PART
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and two scores for each row.

    ``score`` is the log10 probability of the whole text under the model, and ``base_score`` under a
    unigram model with add-one smoothing. ``n_known`` counts the tokens that occur among the model's
    ``train_tokens``.

    A null text is treated as empty and has only the end token. Duplicate rows and null ids are
    preserved, and every duplicate counts in training. Empty input gives empty output; a model
    trained on no rows scores zero.
    """
    word_blocks = build_word_blocks(
        select_id_and_text(docs, lit(False).alias("learned")), part_tokens
    )
    blocks = encode_blocks(word_blocks, model.vocabulary)
    return _score(
        model,
        blocks,
        _build_shard_messages(blocks, model.order, model.n_shards),
        part_tokens,
    )


def train_and_score(
    docs: DataFrame, learned: Column, order: int = 3, part_tokens: int = TOKENS_PER_PART
) -> DataFrame:
    """Train on rows where ``learned`` is true and score all rows, reading the texts only once.

    See ``score_texts`` for the output columns.
    """
    trained = _train(docs, coalesce(learned, lit(False)), order, part_tokens, None)
    return _score(*trained, part_tokens)


class _Windows(NamedTuple):
    """Distinct n-grams sorted by shard, with the index of the n-gram starting at each token."""

    grams: np.ndarray
    shards: np.ndarray
    gram_of: np.ndarray

    @classmethod
    def of(
        cls, tokens: np.ndarray, offsets: np.ndarray, order: int, n_shards: int
    ) -> "_Windows":
        """Build sliding windows, padding those that overrun their text with the end token."""
        windows = np.tile(tokens, (order, 1))
        end_indices = offsets[1:] - 1
        for prev_words, words in zip(windows, windows[1:]):
            words[:-1] = prev_words[1:]
            words[end_indices] = tokens[end_indices]
        ngrams, ngram_indices = deduplicate_ngrams(windows)
        hashes = np.zeros(ngrams.shape[1], np.uint64)
        for words in ngrams[:2]:
            hashes += words
            hashes *= HASH_BASE
        shards = assign_buckets(hashes, n_shards).astype(np.min_scalar_type(n_shards))
        shard_order = np.argsort(shards, kind="stable")
        inverse_order = np.empty_like(shard_order)
        inverse_order[shard_order] = np.arange(len(shard_order))
        return cls(
            ngrams.take(shard_order, axis=1),
            shards.take(shard_order),
            inverse_order.take(ngram_indices),
        )


def _build_shard_messages(blocks: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Return n-grams and their training counts per block and shard, partitioned by shard."""

    def split_by_shard(block: pa.RecordBatch) -> Columns:
        (tokens, lengths), is_training = (
            _unpack_tokens(block),
            from_lists(block["learned"])[0],
        )
        ngrams, shards, ngram_indices = _Windows.of(
            tokens, lengths_to_offsets(lengths), order, n_shards
        )
        counts = np.bincount(
            ngram_indices[np.repeat(is_training, lengths)], minlength=len(shards)
        )
        shard_offsets = run_offsets(shards)
        parts = np.split(ngrams, shard_offsets[1:-1], axis=1)
        return {
            "block": pa.repeat(block["block"][0], len(parts)),
            "shard": shards[shard_offsets[:-1]].astype(np.int64),
            # First-word ids are sorted, so delta encoding keeps the values small.
            "firsts": [
                pack_ints(np.diff(part[0].astype(np.int64), prepend=0))
                for part in parts
            ],
            "others": [pack_ints(part[1:]) for part in parts],
            "counts": [
                pack_ints(part) for part in np.split(counts, shard_offsets[1:-1])
            ],
        }

    input_df = blocks.select("block", "tokens", "lengths", "learned")
    schema = "block long, shard long, firsts binary, others binary, counts binary"
    return map_batches(input_df, split_by_shard, schema, batch_bytes=1).repartition(
        "shard"
    )


def _decode_message(message: dict) -> np.ndarray:
    """Decode the n-grams in one row produced by ``_build_shard_messages``."""
    first_words = np.cumsum(unpack_ints(message["firsts"]), dtype=np.int64)
    other_words = unpack_ints(message["others"]).reshape(-1, len(first_words))
    return np.vstack(
        [first_words.astype(np.min_scalar_type(first_words[-1])), other_words]
    )


def deduplicate_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct columns and the index of each input column among them.

    Word ids are packed into a single sort key. If the next word would overflow the key, the columns
    are presorted with that word's largest (and rarest) ids capped, and the key is replaced by its
    dense rank. The final sort then runs on nearly sorted input.
    """
    base = int(ngrams.max()) + 1
    key = ngrams[0].astype(np.int64)
    permutation = slice(None)
    indices = np.arange(len(key))
    for words in ngrams[1:]:
        max_base = np.iinfo(np.int64).max // (int(key.max()) + 1)
        if max_base < base:
            approx_order = np.argsort(
                key * max_base
                + np.minimum(words[permutation].astype(np.int64), max_base - 1)
            )
            key = np.cumsum(run_start_mask(key.take(approx_order)))
            permutation = indices[permutation].take(approx_order)
        key *= base
        key += words[permutation].astype(np.int64)
    exact_order = np.argsort(key, stable=isinstance(permutation, np.ndarray))
    is_first = run_start_mask(key.take(exact_order))
    permutation = indices[permutation].take(exact_order)
    key[permutation] = np.cumsum(is_first) - 1
    return ngrams.take(permutation[is_first], axis=1), key


def _unpack_tokens(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return unpack_ints(block["tokens"][0].as_py()), from_lists(block["lengths"])[0]


def _train(
    docs: DataFrame, learned: Column, order: int, part_tokens: int, folder: str | None
) -> tuple[NgramModel, DataFrame, DataFrame]:
    """Return the model, the encoded blocks and the shard messages. Tries are built lazily."""
    if order < 2:
        raise ValueError("the order must be 2 or more")
    word_blocks = build_word_blocks(
        select_id_and_text(docs, learned.alias("learned")), part_tokens
    )
    vocabulary = build_vocabulary(word_blocks)
    blocks = encode_blocks(word_blocks, vocabulary)
    unigrams = vocabulary.unigrams
    n_shards = max(1, math.ceil(unigrams.n_tokens / part_tokens))
    folder = create_model_dir(docs.sparkSession, folder)

    def build_shard_tries(batches: Batches) -> Iterator[Columns]:
        messages = (message for batch in batches for message in batch.to_pylist())
        for shard, shard_messages in groupby(messages, itemgetter("shard")):
            ngrams, counts = _sum_ngram_counts(shard_messages, part_tokens)
            ngrams = ngrams.compress(counts > 0, axis=1).astype(np.int64)
            counts = counts[counts > 0]
            arrays = build_trie(ngrams, counts, unigrams.counts(ngrams[0]))
            yield {"shard": [shard], "path": [save_arrays(folder, arrays)]}

    messages_df = _build_shard_messages(blocks, order, n_shards)
    tries = map_stream(
        messages_df.sortWithinPartitions("shard"),
        build_shard_tries,
        "shard long, path string",
    )
    return NgramModel(order, vocabulary, n_shards, tries), blocks, messages_df


def _sum_ngram_counts(
    messages: Iterator[dict], min_buffer_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts per n-gram incrementally, keeping memory proportional to the distinct n-grams."""

    def merge_counts(
        parts: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        ngrams, counts = map(np.hstack, zip(*parts))
        distinct_ngrams, ngram_indices = deduplicate_ngrams(ngrams)
        return distinct_ngrams, np.bincount(ngram_indices, counts).astype(np.int64)

    buffer, n_buffered = [], 0
    for message in messages:
        buffer.append((_decode_message(message), unpack_ints(message["counts"])))
        n_buffered += len(buffer[-1][1])
        if n_buffered > 2 * max(min_buffer_size, len(buffer[0][1])):
            buffer = [merge_counts(buffer)]
            n_buffered = len(buffer[0][1])
    return merge_counts(buffer)


def _score(
    model: NgramModel, blocks: DataFrame, messages_df: DataFrame, part_tokens: int
) -> DataFrame:
    order = model.order
    n_shards = model.n_shards
    unigrams = model.vocabulary.unigrams

    def look_up_ngrams(batches: Batches) -> Iterator[Columns]:
        messages = (message for batch in batches for message in batch.to_pylist())
        for (shard, path), shard_messages in groupby(
            messages, itemgetter("shard", "path")
        ):
            trie = Trie(mmap_arrays(path), order) if path else Trie.empty(order)
            for block_ids, queries in _batch_messages(shard_messages, 2 * part_tokens):
                ngrams, ngram_indices = deduplicate_ngrams(np.hstack(queries))
                chunks = np.array_split(
                    ngrams, 1 + ngrams.shape[1] // _LOOKUP_CHUNK_SIZE, axis=1
                )
                ngram_codes = np.hstack(
                    [trie.look_up(chunk.astype(np.int64)) for chunk in chunks]
                )
                codes = ngram_codes.take(ngram_indices, axis=1)
                split_points = lengths_to_offsets(
                    [query.shape[1] for query in queries]
                )[1:-1]
                yield {
                    "block": block_ids,
                    "shard": [shard] * len(block_ids),
                    "codes": [
                        pack_ints(part)
                        for part in np.split(codes, split_points, axis=1)
                    ],
                }

    def score_block(block: pa.RecordBatch, replies: pa.RecordBatch) -> Columns:
        tokens, lengths = _unpack_tokens(block)
        offsets = lengths_to_offsets(lengths)
        packed_codes = replies.sort_by("shard")["codes"].to_pylist()
        codes = np.hstack(
            [unpack_ints(part).reshape(2 * order - 3, -1) for part in packed_codes]
        )
        codes = codes.take(
            _Windows.of(tokens, offsets, order, n_shards).gram_of, axis=1
        )
        return {
            "doc_id": block["doc_ids"].flatten(),
            "n_tokens": lengths - 1,
            "n_known": block["n_known"].flatten(),
            "train_tokens": np.full(len(lengths), unigrams.n_tokens),
            "base_score": block["base_scores"].flatten(),
            "score": list_sums(
                _log_probabilities(tokens, offsets, codes, unigrams), offsets
            ),
        }

    requests_df = messages_df.join(model.tries.hint("shuffle_hash"), "shard", "left")
    replies_df = map_stream(
        requests_df.sortWithinPartitions("shard"),
        look_up_ngrams,
        "block long, shard long, codes binary",
    )
    schema = (
        "doc_id long, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double"
    )
    return map_cogroups(blocks, replies_df, ["block"], score_block, schema)


def _batch_messages(
    messages: Iterator[dict], batch_size: int
) -> Iterator[tuple[list, list]]:
    """Yield the messages' block ids and n-grams in batches of about ``batch_size`` n-grams."""
    block_ids, queries, n_ngrams = [], [], 0
    for message in messages:
        block_ids.append(message["block"])
        queries.append(_decode_message(message))
        n_ngrams += queries[-1].shape[1]
        if n_ngrams >= batch_size:
            yield block_ids, queries
            block_ids, queries, n_ngrams = [], [], 0
    if block_ids:
        yield block_ids, queries


def _log_probabilities(
    tokens: np.ndarray, offsets: np.ndarray, codes: np.ndarray, unigrams: Unigrams
) -> np.ndarray:
    """Compute per-token log10 probabilities from the ``codes`` of the n-gram at each position."""
    counts = unigrams.counts(tokens)
    probs = unigrams.probabilities(counts)
    positions = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
    backoffs = [
        PRIOR_STRENGTH / (counts + PRIOR_STRENGTH),
        *(PROBABILITY_CODEBOOK.take(row) for row in codes[1::2]),
    ]
    for context_len, (share_codes, backoff) in enumerate(zip(codes[::2], backoffs), 1):
        interpolated = (
            PROBABILITY_CODEBOOK.take(share_codes[:-context_len])
            + backoff[:-context_len] * probs[context_len:]
        )
        np.copyto(
            probs[context_len:],
            np.minimum(interpolated, 1),
            where=positions[context_len:] >= context_len,
        )
    probs[offsets[:-1]] = 1
    return np.log10(probs)
