"""Repartitioning and key salting for workloads whose cost Spark cannot estimate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

STOCKS_PER_SHARD = 2_000


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, for compute-heavy work on a scan of few files."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def assign_shards(
    members: DataFrame, group_key: str, size: int = STOCKS_PER_SHARD
) -> DataFrame:
    """Assign each ``symbol`` a ``shard`` (salt) and add its group's shard count as ``shards``.

    Rows with a null symbol or ``group_key`` are dropped. A group gets one shard per ``size``
    members, so typical groups have a single shard and no overhead. Adaptive query execution cannot
    handle this skew because it sees the size of a join's input, not its fan-out.
    """
    members = members.select("symbol", group_key).dropna()
    large_groups = (
        members.groupBy(group_key)
        .agg(ceil(count("*") / size).cast("int").alias("shards"))
        .where("shards > 1")
    )
    num_shards = coalesce("shards", lit(1))
    return members.join(large_groups, group_key, "left").select(
        "symbol",
        group_key,
        pmod(xxhash64("symbol"), num_shards).cast("int").alias("shard"),
        num_shards.alias("shards"),
    )


def replicate_to_shards(df: DataFrame, name: str = "shard") -> DataFrame:
    """Replicate each row ``shards`` times, with the shard ID in column ``name``."""
    shard_ids = sequence(lit(0), col("shards") - 1)
    return df.withColumn(name, explode(shard_ids)).drop("shards")


def join_group_facts(members: DataFrame, facts: DataFrame, group_key: str) -> DataFrame:
    """Join sharded ``members`` to ``facts`` on ``group_key`` using a salted join."""
    shard_counts = members.select(group_key, "shards").distinct()
    replicated_facts = replicate_to_shards(facts.join(shard_counts, group_key))
    return members.join(replicated_facts, [group_key, "shard"]).drop("shard", "shards")
