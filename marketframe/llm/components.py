"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from marketframe.llm.batches import Batches, Columns, map_stream, iter_rows
from marketframe.llm.joins import skew_safe_join, materialize_to_parquet


def connected_components(edges: DataFrame, last_links: int = 10_000) -> DataFrame:
    """Label each ``node`` of a materialized edge list with the smallest id in its ``component``.

    Each round contracts every node into a neighbour, which removes a constant fraction of the nodes
    on average. Once at most ``last_links`` edges remain, a single task finishes with union-find.
    """
    labels = materialize_to_parquet(
        _contract_graph(edges.toDF("node", "other"), 0, last_links)
    )
    component_ids = materialize_to_parquet(
        labels.groupBy("star").agg(F.min("node").alias("component"))
    )
    return skew_safe_join(labels, component_ids, "star", "node").select(
        "node", "component"
    )


def _contract_graph(edges: DataFrame, round_number: int, last_links: int) -> DataFrame:
    """Assign each ``node`` a ``star`` label that uniquely identifies its component."""
    # Most edges point to a group's smallest id, so the first round ranks by id. Later rounds
    # randomise the order to avoid slow convergence on long chains.
    rank = xxhash64(lit(round_number), "other") if round_number else col("other")
    endpoints = array("node", "other")
    labels = materialize_to_parquet(
        edges.select(explode(endpoints).alias("node"), endpoints.alias("ends"))
        .select("node", explode("ends").alias("other"))
        .groupBy("node")
        .agg(min_by("other", rank).alias("star"))
    )
    source_labelled = skew_safe_join(edges, labels.toDF("node", "a"), "node", "other")
    contracted_edges = materialize_to_parquet(
        skew_safe_join(source_labelled, labels.toDF("other", "b"), "other", "node")
        .where(col("a") != col("b"))
        .select(least("a", "b").alias("node"), greatest("a", "b").alias("other"))
        .distinct()
    )
    n_edges = contracted_edges.count()
    if not n_edges:
        return labels
    if n_edges <= last_links:
        merged_labels = map_stream(
            contracted_edges.coalesce(1), _union_find, "node long, star long"
        )
    else:
        merged_labels = _contract_graph(contracted_edges, round_number + 1, last_links)
    relabelled = skew_safe_join(
        labels,
        materialize_to_parquet(merged_labels.toDF("star", "merged")),
        "star",
        "node",
        "left",
    )
    return relabelled.select("node", coalesce("merged", "star").alias("star"))


def _union_find(batches: Batches) -> Iterator[Columns]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = node = parents[parents[node]]
        return node

    for node, neighbour in iter_rows(batches):
        parents[find_root(node)] = find_root(neighbour)
    yield {"node": list(parents), "star": [find_root(node) for node in parents]}
