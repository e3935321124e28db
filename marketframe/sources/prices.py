"""Deduplicate raw, overlapping price downloads into one bar per instrument and date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, timestamp_seconds, unix_date

from marketframe.functions.dates import session_date
from marketframe.operators.latest import get_latest_rows
from marketframe.operators.returns import simple_returns
from marketframe.panel import STOCKS, Panel
from marketframe.sources.schemas import BAR_VALUE_COLUMNS
from marketframe.sources.tables import file_bytes, read_table

# Deduplication order: keep the latest download, breaking ties by the latest timestamp.
DOWNLOAD_RANK_COLUMNS = ("fetch_id", "ts")

# This much input holds about 200,000 bars, well within what a task can sort in memory.
BYTES_PER_TASK = 4 << 20

# IANA time zone IDs that Spark supports but Java does not list.
_UNLISTED_ZONES = ("EST", "MST", "HST")


def add_trading_date(downloads: DataFrame, start: date | None = None) -> DataFrame:
    """Add the exchange-local trading ``date`` and filter out dates before ``start``."""
    # Joins infer this filter only for their own branch of the plan. Applying it explicitly keeps
    # all branches identical, so Spark can reuse their shuffle exchanges.
    dated_df = downloads.where("symbol IS NOT NULL").withColumn(
        "date", session_date("ts", "tz")
    )
    if start is None:
        return dated_df
    # The local date filter cannot be pushed down to the scan, so also filter on ts. A one-day
    # margin is safe because no time zone is a full day ahead of UTC.
    min_ts = timestamp_seconds((unix_date(lit(start)).cast("bigint") - 1) * 86_400)
    return dated_df.where((col("ts") >= min_ts) & (col("date") >= start))


def ranked_bars(
    downloads: DataFrame,
    values: Sequence[str] = BAR_VALUE_COLUMNS,
    *,
    start: date | None = None,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Return the latest row per series and date, retaining the rank columns for later merges.

    The entire row is kept as is: nulls are not filled from older downloads.
    """
    dated_df = add_trading_date(downloads, start).select(
        *panel.key, *values, *DOWNLOAD_RANK_COLUMNS
    )
    return get_latest_rows(dated_df, panel.key, DOWNLOAD_RANK_COLUMNS)


def daily_bars(
    downloads: DataFrame, *, start: date | None = None, panel: Panel = STOCKS
) -> DataFrame:
    """Return one bar per series and trading day from ``start`` onward."""
    return ranked_bars(downloads, start=start, panel=panel).drop(*DOWNLOAD_RANK_COLUMNS)


def trading_days(downloads: DataFrame, *, panel: Panel = STOCKS) -> DataFrame:
    """Return distinct dates per series. Cheaper than ``daily_bars`` if prices are not needed."""
    return add_trading_date(downloads).select(*panel.key).distinct()


def drop_unknown_zones(downloads: DataFrame) -> DataFrame:
    """Drop rows whose ``tz`` is not a valid time zone ID instead of failing on them."""
    available_zones = downloads.sparkSession.sql(
        "SELECT java_method('java.time.ZoneId', 'getAvailableZoneIds')"
    ).first()[0]
    zones_sql = ", ".join(
        f"'{zone}'"
        for zone in (*available_zones.strip("[]").split(", "), *_UNLISTED_ZONES)
    )
    valid_tz = expr(f"CASE WHEN tz IN ({zones_sql}) THEN tz END")
    return downloads.withColumn("tz", valid_tz).where("tz IS NOT NULL")


def read_bars(
    spark: SparkSession, data_dir: str, *, start: date | None = None
) -> DataFrame:
    """Read daily bars for all stocks."""
    return daily_bars(read_table(spark, data_dir, "price_bars"), start=start)


def read_closes(
    spark: SparkSession, data_dir: str, *, start: date | None = None
) -> DataFrame:
    """Read the ``symbol``, ``date`` and ``close`` of each stock's daily bars."""
    return read_bars(spark, data_dir, start=start).select(*STOCKS.key, "close")


def read_close_series(
    spark: SparkSession, data_dir: str, *, start: date | None = None
) -> DataFrame:
    """Read closing prices partitioned by stock, scaling the partition count with input size."""
    downloads = read_table(spark, data_dir, "price_bars")
    closes = daily_bars(downloads, start=start).select(*STOCKS.key, "close")
    return STOCKS.colocate(closes, file_bytes(downloads) // BYTES_PER_TASK)


def read_returns(
    spark: SparkSession, data_dir: str, *, start: date | None = None
) -> DataFrame:
    """Read each stock's closing prices with the simple ``returns`` since the previous bar."""
    return simple_returns(read_close_series(spark, data_dir, start=start))


def read_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct ``symbol`` and ``date`` pairs for all stocks."""
    return trading_days(read_table(spark, data_dir, "price_bars"))


def read_peer_bars(
    spark: SparkSession, data_dir: str, *, start: date | None = None
) -> DataFrame:
    """Read daily bars for indices, exchange rates, large-cap stocks and commodities."""
    return daily_bars(read_table(spark, data_dir, "peer_bars"), start=start)
