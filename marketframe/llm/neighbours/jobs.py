"""Build a sharded index over a table of vectors, and search it with blocks of queries.

Rows are hash-partitioned into shards rather than partitioned spatially, so shards stay balanced
however many vectors are identical, and recall does not depend on the table size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from marketframe.llm.arrays import from_lists
from marketframe.llm.batches import Columns, map_cogroups, map_groups
from marketframe.llm.joins import skew_safe_join, materialize_to_parquet
from marketframe.llm.neighbours.forest import Forest


@dataclass(frozen=True)
class ForestIndex:
    """The materialized tables of an index.

    ``forests`` has one forest per ``dimensions`` and ``shard``. ``shard_counts`` has the number of
    shards, ``n``, per ``dimensions``.
    """

    forests: DataFrame
    shard_counts: DataFrame


def build_index(
    vectors: DataFrame,
    trees: int = 32,
    leaf_size: int = 64,
    shard_rows: int = 16_384,
    seed: int = 0,
) -> ForestIndex:
    """Build an index from a DataFrame with ``vec_id`` and ``embedding`` columns.

    Rows are skipped if the id or the vector is null, or if the vector is empty, all zeros, or
    contains a null or non-finite component. Duplicate rows are indexed once.
    """

    def build_forests(batch: pa.RecordBatch, shard_offsets: np.ndarray) -> Columns:
        shards = (
            _ids_and_vectors(batch[start:end])
            for start, end in zip(shard_offsets, shard_offsets[1:])
        )
        return {
            "dimensions": batch["dimensions"].take(shard_offsets[:-1]),
            "shard": batch["shard"].take(shard_offsets[:-1]),
            "forest": [
                Forest.grow(*shard, trees, leaf_size, seed).to_bytes()
                for shard in shards
            ],
        }

    sharded_vectors, shard_counts = _partition_vectors(vectors, shard_rows, "shard")
    schema = "dimensions int, shard long, forest binary"
    forests = map_groups(
        sharded_vectors, ["dimensions", "shard"], ["vec_id"], build_forests, schema
    )
    return ForestIndex(materialize_to_parquet(forests), shard_counts)


def nearest_neighbours(
    index: ForestIndex,
    queries: DataFrame,
    k: int = 10,
    reach: float = 0.2,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id, rank, vec_id, score``.

    ``score`` is the exact Euclidean distance in double precision, and ties are broken by the smaller
    id. Each query searches the indexed vectors of the same dimensionality, excluding those with its
    own id, and returns all of them if there are fewer than ``k``. Queries are filtered in the same
    way as indexed rows; if either side is empty, the result is empty. A larger ``reach`` improves
    recall, and infinity makes the search exact.
    """

    def search_shard(shard: pa.RecordBatch, block: pa.RecordBatch) -> Columns:
        forest = Forest.from_bytes(shard["forest"][0].as_py())
        ids, vectors = _ids_and_vectors(block)
        results = [
            forest.search(v, i, k, reach)
            for i, v in zip(ids, vectors.astype(np.float64))
        ]
        neighbours, distances = zip(*results)
        return {
            "query_id": np.repeat(
                ids, [len(neighbour_ids) for neighbour_ids in neighbours]
            ),
            "vec_id": np.concatenate(neighbours),
            "score": np.concatenate(distances),
        }

    query_blocks, block_counts = _partition_vectors(queries, block_rows, "block")
    candidates = map_cogroups(
        _replicate_rows(index.forests, block_counts, "block", spread_by="shard"),
        _replicate_rows(query_blocks, index.shard_counts, "shard", spread_by="vec_id"),
        ["dimensions", "shard", "block"],
        search_shard,
        "query_id long, vec_id long, score double",
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or None if ``exact`` is empty."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit")).distinct()
    exact_with_hits = exact.join(hits, ["query_id", "vec_id"], "left")
    return exact_with_hits.agg(avg(zeroifnull("hit"))).first()[0]


def _partition_vectors(
    vectors: DataFrame, rows_per_partition: int, partition_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows with a partition id, and the partition count ``n`` per ``dimensions``."""
    valid_vectors = materialize_to_parquet(
        vectors.where(col("vec_id").isNotNull() & _is_valid_vector(col("embedding")))
        .select(col("vec_id").cast("long").alias("vec_id"), "embedding")
        .distinct()
        .withColumn("dimensions", size("embedding"))
    )
    partition_counts = materialize_to_parquet(
        valid_vectors.groupBy("dimensions").agg(
            ceil(count("*") / rows_per_partition).alias("n")
        )
    )
    partition_id = pmod(xxhash64("vec_id", "embedding"), "n")
    return (
        skew_safe_join(valid_vectors, partition_counts, "dimensions", "vec_id")
        .withColumn(partition_col, partition_id)
        .drop("n"),
        partition_counts,
    )


def _replicate_rows(
    df: DataFrame, partition_counts: DataFrame, partition_col: str, spread_by: str
) -> DataFrame:
    """Replicate each row once per partition on the other side of the cogroup."""
    partition_ids = explode(sequence(lit(0).cast("long"), col("n") - 1))
    return (
        skew_safe_join(df, partition_counts, "dimensions", spread_by)
        .withColumn(partition_col, partition_ids)
        .drop("n")
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)


def _ids_and_vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch["vec_id"].to_numpy(), from_lists(batch["embedding"])[0].reshape(
        len(batch), -1
    )
