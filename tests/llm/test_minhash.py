"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

from itertools import accumulate, combinations
from random import Random

import pyarrow as pa
import pytest

from marketframe.llm.components import connected_components
from marketframe.llm.minhash import MinHash, drop_near_duplicates, near_duplicates
from marketframe.sources.frames import create_local_df
from tests.llm.support import (
    documents,
    replace_random_words,
    collect_sorted_ids,
    random_text,
    with_clashing_columns,
)


def get_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_dedup(texts, shingle_size):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size, 0) + bool(words))
        }
        for words in tokenized
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = (
        (i, j) for (i, a), (j, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)
    )
    component = get_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingles), component[i], component[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def make_near_duplicate_texts():
    """Build a shuffled corpus of near-duplicates.

    It contains a dense cluster, a sparse cluster without its source text, a chain of successive
    edits, texts that share a passage, and edge cases.
    """
    texts = [
        replace_random_words(random_text(1, 200), seed, seed % 3) for seed in range(90)
    ]
    texts += [
        replace_random_words(random_text(2, 60), seed, 1 + seed % 3)
        for seed in range(90)
    ]
    texts += accumulate(
        range(60),
        lambda text, seed: replace_random_words(text, seed, 2),
        initial=random_text(3, 100),
    )
    texts += [
        f"{random_text(4, 60)} {random_text(100 + seed, 5 + seed % 9)}"
        for seed in range(60)
    ]
    texts += [random_text(200 + seed, 1 + seed) for seed in range(60)]
    texts += [None, None, "", " \n", "One", "one\t"]
    texts += ["a b c d e", "A b c d e f", "x y " * 50, "y x y"]
    texts += [
        random_text(5, 40_000),
        replace_random_words(random_text(5, 40_000), 0, 300),
    ]
    Random(0).shuffle(texts)
    return texts


def test_bigram_clusters_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    result = near_duplicates(documents(spark, texts), MinHash(shingle_words=2))
    assert sorted(result.collect()) == brute_force_dedup(texts, 2)


def test_small_tiles_and_salted_joins_match_brute_force(spark, no_broadcasts):
    texts = make_near_duplicate_texts()
    result = near_duplicates(documents(spark, texts), tile=7)
    assert sorted(result.collect()) == brute_force_dedup(texts, 5)


def test_keeps_one_row_per_cluster(spark):
    text = random_text(0, 300)
    rows = [
        (5, text),
        (3, replace_random_words(text, 0, 1)),
        (3, replace_random_words(text, 0, 1)),
        (4, text),
        (4, text),
    ]
    rows += [(None, text), (6, None), (7, None), (8, "two texts"), (8, "one id")]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_ids(deduplicated_df) == [None, 3, 6, 7, 8]


def test_signature_match_rate_estimates_jaccard_similarity():
    minhash = MinHash(shingle_words=1)
    match_rates = []
    for seed in range(100):
        words = [f"{seed}-{i}" for i in range(100)]
        shingle_sets = minhash.shingle_sets(
            pa.array([" ".join(words[:90]), " ".join(words[10:])])
        )
        first, second = minhash.signatures(*shingle_sets)
        match_rates.append((first == second).mean())
    assert sum(match_rates) / 100 == pytest.approx(0.8, abs=0.01)
    assert min(match_rates) * minhash.coordinates >= minhash.min_matches


def test_contraction_alone_finds_components_of_long_chain(spark):
    edges = (
        [(n, n + 1) for n in range(30)]
        + [(100, n) for n in range(50, 60)]
        + [(7, 7), (70, 70)]
    )
    result = connected_components(
        create_local_df(spark, edges, "a BIGINT, b BIGINT"), last_links=0
    )
    assert dict(result.collect()) == get_connected_components(
        {n for edge in edges for n in edge}, edges
    )
