"""Bounded random samples for fitting small models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

_HASH_RANGE = 1 << 62


def sample_documents(docs_df: DataFrame, n_rows: int, seed: int = 0) -> DataFrame:
    """Return the ``n_rows`` rows with the lowest ``draw``, a seeded hash of ``doc_id``.

    The sample does not depend on partitioning. Rows that are very unlikely to be selected are
    filtered out within their partitions, so the final sort processes few rows.
    """
    fraction = min(1, (2 * n_rows + 100) / max(docs_df.count(), 1))
    hashed_df = docs_df.withColumn(
        "draw", pmod(xxhash64(lit(seed), "doc_id"), _HASH_RANGE)
    )
    return (
        hashed_df.where(col("draw") < int(fraction * _HASH_RANGE))
        .orderBy("draw")
        .limit(n_rows)
    )
