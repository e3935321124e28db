"""Deduplicate rows by keeping the latest row for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number


def get_latest_rows(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each ``key``, sorted by the ``order_by`` columns descending.

    Spark plans this as a window group limit before and after the shuffle. Each task emits at most
    one row per key, so a key with millions of duplicates does not skew the shuffle.
    """
    window = Window.partitionBy(*key).orderBy(*map(desc, order_by))
    ranked = df.withColumn("_place", row_number().over(window))
    return ranked.where("_place = 1").drop("_place")
