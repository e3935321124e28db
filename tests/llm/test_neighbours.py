"""Test the forest-based nearest-neighbour search against brute force."""

import math

import numpy as np

from marketframe.llm.neighbours import build_index, nearest_neighbours, recall
from marketframe.llm.neighbours.forest import Forest
from marketframe.sources.frames import create_local_df
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"
NEIGHBOUR_SCHEMA = "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"


def brute_force_neighbours(points, query_ids):
    rows = []
    for query_id in query_ids:
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        nearest = [
            n for n in np.argsort(distances, kind="stable")[:11] if n != query_id
        ][:10]
        rows += [(query_id, rank, n, distances[n]) for rank, n in enumerate(nearest, 1)]
    return rows


def test_recall_on_random_unit_vectors(spark):
    points = np.random.default_rng(0).normal(size=(16_000, 64)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = create_local_df(spark, list(enumerate(points)), VECTOR_SCHEMA)
    approximate_df = nearest_neighbours(
        build_index(vectors), vectors.where("vec_id % 100 = 0")
    )
    exact_df = create_local_df(
        spark, brute_force_neighbours(points, range(0, 16_000, 100)), NEIGHBOUR_SCHEMA
    )
    assert recall(approximate_df, exact_df) >= 0.95


def test_unbounded_search_is_exact_with_shards_blocks_and_skew(spark, no_broadcasts):
    points = np.random.default_rng(0).integers(1, 6, (900, 3)).astype(np.float32)
    points[::3] = 2
    vectors = create_local_df(spark, list(enumerate(points)), VECTOR_SCHEMA)
    index = build_index(vectors, trees=3, leaf_size=4, shard_rows=300)
    queries = vectors.where("vec_id % 50 = 0")
    result = nearest_neighbours(index, queries, reach=math.inf, block_rows=5)
    assert_same_rows(result, brute_force_neighbours(points, range(0, 900, 50)))


def test_clustered_vectors_need_few_exact_distances(monkeypatch):
    rng = np.random.default_rng(0)
    points = rng.normal(np.repeat(rng.normal(size=(400, 32)), 20, axis=0), 0.05)
    forest = Forest.grow(np.arange(8000), points, 8, 32, 0)
    original_rerank = Forest._rerank
    reranked_rows = []

    def spy_rerank(self, query, rows, *args):
        reranked_rows.extend(rows)
        return original_rerank(self, query, rows, *args)

    monkeypatch.setattr(Forest, "_rerank", spy_rerank)
    ids, _ = forest.search(points[0], 0, 10, 0.2)
    assert ids.tolist() == [row[2] for row in brute_force_neighbours(points, [0])]
    assert len(reranked_rows) < 400


def test_invalid_vectors_are_ignored(spark):
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [1, 2]),
        (2, None),
        (3, [0, 0]),
        (4, [1, None]),
    ]
    rows += [
        (5, [math.nan, 1]),
        (6, [-math.inf, 1]),
        (7, []),
        (8, [1, 2, 3]),
        (None, [1, 0]),
    ]
    vectors = with_clashing_columns(create_local_df(spark, rows, VECTOR_SCHEMA))
    result = nearest_neighbours(build_index(vectors), vectors)
    assert_same_rows(result, [(0, 1, 1, 2), (1, 1, 0, 2)])


def test_empty_input_returns_no_rows(spark):
    empty_df = create_local_df(spark, [], VECTOR_SCHEMA)
    assert nearest_neighbours(build_index(empty_df), empty_df).isEmpty()
