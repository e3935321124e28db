"""Materialize intermediate tables and join against them safely, whatever their size or key skew."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from marketframe.storage import materialize

# Id tables up to this size are worth broadcasting, since that avoids shuffling all document text.
ID_BROADCAST_BYTES = 16 << 20

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_PACKED_WRITE_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.page.size.row.check.min": "1",
}


def materialize_to_parquet(df: DataFrame, packed: bool = False) -> DataFrame:
    """Write ``df`` to shared storage and let Spark clean up its upstream shuffle files.

    Set ``packed`` for tables with a few large, already compressed rows. They are written without
    compression, dictionary encoding or column statistics.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df, _PACKED_WRITE_OPTIONS if packed else None)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def can_broadcast(df: DataFrame, min_threshold: int = 0) -> bool:
    """Return whether a materialized table's files fit within the session's broadcast threshold.

    The threshold is raised to at least ``min_threshold`` bytes, unless broadcasts are disabled.
    """
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and size_bytes <= max(threshold, min_threshold)


def with_hash_join_hint(ids_df: DataFrame) -> DataFrame:
    """Hint a materialized id table as the build side of a hash join, to avoid sorting the texts."""
    return ids_df.hint(
        "broadcast" if can_broadcast(ids_df, ID_BROADCAST_BYTES) else "shuffle_hash"
    )


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join the materialized ``lookup_df`` to ``df``, which may be heavily skewed on ``key``.

    A small lookup table is broadcast. Otherwise the join key is salted with a hash of ``spread_by``
    to spread each key across the shuffle partitions, and lookup rows are replicated only for the
    salts that occur with their key.
    """
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(n_partitions)))
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
