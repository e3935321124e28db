"""Data quality checks to run on price data before modelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    when,
)

from marketframe.panel import STOCKS, Panel

# SQL failure condition for each check. A condition that evaluates to null is not a failure.
BAR_CHECKS = {
    "missing_values": """
        open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
        OR volume IS NULL OR dividends IS NULL OR stock_splits IS NULL
    """,
    "nonpositive_prices": "least(open, high, low, close) <= 0",
    "broken_ranges": "high < low OR greatest(open, close) > high OR least(open, close) < low",
    "negative_volumes": "volume < 0",
}


def failing_bars(bars: DataFrame) -> DataFrame:
    """Return the bars that fail any check, with the failed check names in ``reasons``."""
    failure_reasons = [
        when(expr(condition), name) for name, condition in BAR_CHECKS.items()
    ]
    invalid_bars = bars.where(isnotnull(coalesce(*failure_reasons)))
    return invalid_bars.withColumn("reasons", array_compact(array(*failure_reasons)))


def quality_report(downloads: DataFrame, invalid_bars: DataFrame) -> DataFrame:
    """Report per-stock deduplication counts for dated ``downloads`` and failures for each check.

    Each raw row is a duplicate (``repeated_rows``), superseded by a later row for the same date
    (``replaced_rows``) or retained (``bars``). Aggregating in stages allows partial aggregation
    before every shuffle, so a stock with very many downloads does not cause skew.
    """
    version_counts = downloads.groupBy(*STOCKS.key, "fetch_id", "ts").agg(
        count("*").alias("rows")
    )
    daily_counts = version_counts.groupBy(*STOCKS.key).agg(
        F.sum("rows").alias("rows"), count("*").alias("versions")
    )
    symbol_counts = daily_counts.groupBy("symbol").agg(
        F.sum("rows").alias("raw_rows"),
        (F.sum("rows") - F.sum("versions")).alias("repeated_rows"),
        (F.sum("versions") - count("*")).alias("replaced_rows"),
        count("*").alias("bars"),
    )
    failure_counts = invalid_bars.groupBy("symbol").agg(
        *(count_if(array_contains("reasons", name)).alias(name) for name in BAR_CHECKS)
    )
    return symbol_counts.join(failure_counts, "symbol", "left").fillna(
        0, list(BAR_CHECKS)
    )


def series_extent(df: DataFrame, *, panel: Panel = STOCKS) -> DataFrame:
    """Return each series' ``bars`` count, first and last date as strings, and ``longest_gap``."""
    with_gaps = df.withColumn("_gap", datediff(panel.time, panel.lag(panel.time)))
    return with_gaps.groupBy(*panel.by).agg(
        count("*").alias("bars"),
        F.min(panel.time).cast("string").alias("first_date"),
        F.max(panel.time).cast("string").alias("last_date"),
        F.max("_gap").alias("longest_gap"),
    )
