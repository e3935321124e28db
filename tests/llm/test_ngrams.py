"""Test the trie-based n-gram model against a dictionary-based reference implementation."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from marketframe.llm.ngrams import score_texts, train_and_score, train_model
from marketframe.llm.ngrams.elias_fano import EliasFano, encode
from marketframe.llm.ngrams.model import deduplicate_ngrams
from marketframe.llm.ngrams.trie import DISCOUNT, PRIOR_STRENGTH
from tests.llm.support import WORDS, collect_by_id, documents, with_clashing_columns
from tests.support import assert_same_rows


def generate_markov_text(seed, length):
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, word_index, words = Random(seed), 0, []
    for _ in range(length):
        word_index = (3 * word_index + rng.randrange(3)) % 40
        words.append(WORDS[word_index])
    return " ".join(words)


def compute_reference_scores(train_texts, rows, order):
    def tokenize(text):
        return ["start", *(text or "").encode().lower().split(), "end"]

    def quantize(value, steps=16):
        return value and 10 ** (round(math.log10(value) * steps) / steps)

    counts = Counter(
        tuple(words[start : start + n])
        for words in map(tokenize, train_texts)
        for n in range(1, order + 1)
        for start in range(len(words) - n + 1)
    )
    successor_counts = Counter(ngram[:-1] for ngram in counts)
    n_tokens = sum(len(tokenize(text)) - 1 for text in train_texts)
    total = n_tokens + successor_counts[()]

    def compute_probability(ngram):
        context = ngram[:-1]
        unigram_count = round(quantize(counts[ngram[:1]], 64))
        if len(ngram) == 1:
            return (unigram_count + 1) / total
        if len(ngram) == 2:
            prob = counts[ngram] / (unigram_count + PRIOR_STRENGTH)
            backoff = PRIOR_STRENGTH / (unigram_count + PRIOR_STRENGTH)
        elif counts[context]:
            prob = max(counts[ngram] - DISCOUNT, 0) / counts[context]
            backoff = quantize(DISCOUNT * successor_counts[context] / counts[context])
        else:
            prob, backoff = 0, 1
        return min(quantize(prob) + backoff * compute_probability(ngram[1:]), 1)

    for doc_id, text in rows:
        words = tuple(tokenize(text))
        word_counts = [counts[(word,)] for word in words[1:]]
        ngrams = (words[max(end - order, 0) : end] for end in range(2, len(words) + 1))
        base_score = sum(math.log10((count + 1) / total) for count in word_counts)
        score = sum(math.log10(compute_probability(ngram)) for ngram in ngrams)
        yield doc_id, len(word_counts), np.count_nonzero(
            word_counts
        ), n_tokens, base_score, score


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**40)),
    st.lists(st.integers(0, 2**41)),
)
def test_elias_fano_access_and_search_match_numpy(values, extra_targets):
    values = np.array(sorted(values), np.int64)
    sequence = EliasFano(encode(values, "x"), "x")
    targets = np.array([*values, *(values + 1), *extra_targets], np.int64)
    indices, is_equal = sequence.successors(targets)
    assert (sequence.at(np.arange(len(values))) == values).all()
    assert (indices == np.searchsorted(values, targets)).all()
    assert (is_equal == np.isin(targets, values)).all()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 256 * 10_000, 10_000))
    assert 8 * sum(array.nbytes for array in encode(values, "x").values()) < 10.1 * len(
        values
    )


@pytest.mark.parametrize("largest", [3, 2**22, 2**40])
def test_ngrams_are_sorted_and_deduplicated_for_any_vocabulary_size(largest):
    ngrams = np.random.default_rng(0).choice([0, 1, largest - 1, largest], (4, 2000))
    expected = np.unique(ngrams, axis=1, return_inverse=True)
    assert all(map(np.array_equal, deduplicate_ngrams(ngrams), expected))


@pytest.mark.parametrize(
    ("order", "part_tokens"), [(2, 1 << 20), (3, 1000), (4, 40_000)]
)
def test_scores_match_reference_regardless_of_sharding(spark, order, part_tokens):
    rows = [(seed, generate_markov_text(seed, 3 * seed)) for seed in range(100)]
    rows += [
        (100, None),
        (102, "Unseen É\twords"),
        (None, "x"),
        rows[7],
        (101, generate_markov_text(0, 30_000)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    train_texts = [text for doc_id, text in rows if doc_id and doc_id % 3]
    scores = train_and_score(docs, col("doc_id") % 3 > 0, order, part_tokens)
    assert_same_rows(scores, list(compute_reference_scores(train_texts, rows, order)))


def test_saved_model_scores_ordered_text_above_shuffled_text(spark, tmp_path):
    model = train_model(
        documents(spark, [generate_markov_text(0, 20_000)]), folder=str(tmp_path)
    )
    text = generate_markov_text(1, 500)
    texts = [text, " ".join(Random(0).sample(text.split(), 500))]
    scores = collect_by_id(score_texts(documents(spark, texts), model))
    assert (
        scores[0].score > 0.4 * scores[0].base_score
        and scores[1].score < 2.5 * scores[0].score
    )
    assert len(list(tmp_path.glob("*.arrow"))) == model.n_shards


def test_handles_empty_input_and_empty_training_set(spark):
    assert train_and_score(documents(spark, []), lit(True)).isEmpty()
    scores = train_and_score(documents(spark, ["a b"]), lit(False))
    assert scores.collect() == [(0, 3, 0, 0, 0.0, 0.0)]
