"""Jobs that ingest, validate and upsert raw data."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketframe.operators import quality, releases
from marketframe.panel import Panel
from marketframe.sources.price_files import parse_price_files
from marketframe.sources.prices import (
    daily_bars,
    add_trading_date,
    drop_unknown_zones,
    trading_days,
)
from marketframe.sources.schemas import BAR_VALUE_COLUMNS
from marketframe.sources.tables import read_table, read_tables
from marketframe.storage import Database
from marketframe.streaming.live import LiveBars
from marketframe.universe import START_DATE

PRICE_TABLES = ("price_bars", "peer_bars")
RELEASE_TABLES = ("macro_releases", "regional_releases")

_BARS_BY_SOURCE_PANEL = Panel(("source", "symbol"))
_SOURCE_SERIES_KEY = ("source", "series_id")


def load_price_history(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    start: date = START_DATE,
    symbols: Sequence[str] | None = None,
    tag: str | None = None,
) -> DataFrame:
    """Write deduplicated daily bars from ``start`` onward to the ``bars`` table.

    Includes all stocks and peers unless filtered by ``symbols``. The ``source`` column identifies
    the input table. The write is skipped if the existing table already has ``tag``.
    """
    downloads = drop_unknown_zones(read_tables(spark, data_dir, PRICE_TABLES))
    if symbols is not None:
        downloads = downloads.where(col("symbol").isin(*symbols))
    bars = daily_bars(downloads, start=start, panel=_BARS_BY_SOURCE_PANEL)
    description = f"Daily bars from {start}, each from the latest download of its day."
    return (database or Database.scratch(spark)).save(
        "bars", bars, description, tag=tag
    )


def load_price_files(
    spark: SparkSession, data_dir: str, *, database: Database | None = None
) -> DataFrame:
    """Parse CSV price files into ``file_bars`` and quarantine bad records in ``file_rejects``."""
    parsed = parse_price_files(read_table(spark, data_dir, "price_files"))
    database = database or Database.scratch(spark)
    database.save(
        "file_rejects", parsed.quarantine, "Price files and lines that were not loaded."
    )
    return database.save(
        "file_bars", parsed.bars, "Daily bars parsed from saved price files."
    )


def load_release_history(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    start: date = START_DATE,
    as_of: date = date(2024, 2, 29),
    series: Sequence[str] | None = None,
) -> DataFrame:
    """Write all observations published from ``start`` through ``as_of`` to ``releases``.

    The date range is explicit and independent of the current date, so reruns are reproducible.
    """
    raw_releases = read_tables(spark, data_dir, RELEASE_TABLES)
    if series is not None:
        raw_releases = raw_releases.where(col("series_id").isin(*series))
    history = releases.release_history(
        raw_releases, start, as_of, by=_SOURCE_SERIES_KEY
    )
    description = (
        f"Economic figures in every version published from {start} through {as_of}."
    )
    return (database or Database.scratch(spark)).save("releases", history, description)


def upsert_price_history(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    loaded_before: datetime = datetime(2023, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Upsert downloads fetched since ``loaded_before`` and label each bar with its merge outcome.

    If the table does not exist, it is first backfilled from the earlier downloads.
    """
    downloads = read_table(spark, data_dir, "price_bars")
    is_before_cutoff = col("fetched_at") < loaded_before
    bars = LiveBars(database or Database.scratch(spark), "price_history")
    if not bars.table.exists():
        bars.update(downloads.where(is_before_cutoff))
    previous_version = bars.table.current_version()
    bars.update(downloads.where(~is_before_cutoff))
    return bars.table.read_with_outcome(previous_version, BAR_VALUE_COLUMNS).drop("ts")


def price_quality_report(
    spark: SparkSession, data_dir: str, *, database: Database | None = None
) -> DataFrame:
    """Count duplicate, superseded and invalid rows per stock, and write ``failing_bars``."""
    downloads = read_table(spark, data_dir, "price_bars")
    invalid_bars = (database or Database.scratch(spark)).save(
        "failing_bars",
        quality.failing_bars(daily_bars(downloads)),
        "Bars with missing or impossible values, and the checks they fail.",
    )
    return quality.quality_report(add_trading_date(downloads), invalid_bars)


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range and longest gap of each price series."""
    days = trading_days(
        read_tables(spark, data_dir, PRICE_TABLES), panel=_BARS_BY_SOURCE_PANEL
    )
    return quality.series_extent(days, panel=_BARS_BY_SOURCE_PANEL)


def clean_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate releases by series and publication date, keeping the latest period."""
    return releases.deduplicate_releases(
        read_tables(spark, data_dir, RELEASE_TABLES), by=_SOURCE_SERIES_KEY
    )


def release_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period's initial publication lag and the size of its later revisions."""
    raw_releases = read_tables(spark, data_dir, RELEASE_TABLES)
    return releases.release_revisions(raw_releases, by=_SOURCE_SERIES_KEY)
