"""Test benchmark leak detection against naive greedy string tiling of all pairs."""

from itertools import product
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from marketframe.llm.decontamination import (
    flag_contamination,
    drop_contaminated,
    find_benchmark_leaks,
)
from marketframe.llm.tiling import greedy_string_tiling
from marketframe.sources.frames import create_local_df
from tests.llm.support import (
    documents,
    replace_random_words,
    collect_sorted_ids,
    random_text,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def naive_greedy_tiling(item, text, min_match):
    item, text, tiles = [*item, "end of item"], [*text, "end of text"], []

    def match_length(i, j):
        return next(
            length
            for length in range(len(item))
            if item[i + length] != text[j + length]
        )

    while True:
        pairs = (
            (i, j) for i, a in enumerate(item) for j, b in enumerate(text) if a == b
        )
        i, j = max(pairs, key=lambda pair: match_length(*pair), default=(-1, -1))
        if (length := match_length(i, j)) < min_match:
            return tiles
        tiles.append((i, j, length))
        item[i : i + length], text[j : j + length] = ["marked item"] * length, [
            "marked"
        ] * length


@settings(deadline=None)
@given(*[st.lists(st.integers(1, 3), max_size=25)] * 2, st.integers(1, 4))
def test_tiling_matches_naive_implementation(item, text, min_match):
    tiles = greedy_string_tiling(
        np.array(item, np.int64), np.array(text, np.int64), min_match
    )
    assert tiles == naive_greedy_tiling(item, text, min_match)


def test_leaks_match_all_pairs_comparison(spark, no_broadcasts):
    rng, common_prefix = Random(0), random_text(99, 8)
    items = [f"{common_prefix} {random_text(seed, 6 + 4 * seed)}" for seed in range(8)]
    texts = []
    for seed in range(80):
        words = replace_random_words(rng.choice(items), seed, seed % 4).split()
        passages = [
            " ".join(words[start : start + 6]) for start in range(0, len(words), 6)
        ]
        sampled_passages = rng.sample(passages, rng.randint(1, len(passages)))
        texts.append(
            f" {random_text(200 + seed, seed % 3)} ".join(
                [random_text(300 + seed, 9), *sampled_passages]
            )
        )

    expected = []
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        tiles = naive_greedy_tiling(item.split(), text.split(), 4)
        if (coverage := sum(tile[2] for tile in tiles) / len(item.split())) >= 0.5:
            expected.append((doc_id, item_id, coverage, sorted(tiles)))
    leaks = find_benchmark_leaks(
        documents(spark, texts),
        create_local_df(spark, list(enumerate(items)), ITEMS_SCHEMA),
    )
    assert 20 < len(expected) < 80
    assert sorted(leaks.collect()) == expected


def test_handles_nulls_duplicates_case_and_punctuation(spark):
    item = random_text(0, 30)
    reformatted_item = item.upper().replace(" ", ",\n")
    rows = [
        (1, f"{random_text(1, 50_000)} {item}"),
        (2, reformatted_item),
        (2, reformatted_item),
        (3, None),
        (4, ""),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (None, item), (5, "too short")])
    )
    items = [(9, item), (9, item), (7, item), (None, None), (3, ""), (4, "too short")]
    benchmark = with_clashing_columns(create_local_df(spark, items, ITEMS_SCHEMA))
    expected_leak = (True, 2, 7, 1.0)
    expected_clean = (False, 0, None, 0.0)
    result = flag_contamination(docs, benchmark).orderBy("doc_id").collect()
    assert [row[1:] for row in result] == [expected_leak] * 4 + [expected_clean] * 3
    clean_docs = drop_contaminated(docs, benchmark)
    assert (clean_docs.columns, collect_sorted_ids(clean_docs)) == (
        docs.columns,
        [3, 4, 5],
    )


def test_empty_benchmark_drops_no_documents(spark):
    clean_docs = drop_contaminated(
        documents(spark, [random_text(0, 9)]), create_local_df(spark, [], ITEMS_SCHEMA)
    )
    assert collect_sorted_ids(clean_docs) == [0]
