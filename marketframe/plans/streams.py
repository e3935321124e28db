"""Streaming jobs that process all available input into a live table and return its contents.

When rerun with the same ``database``, a job resumes from its checkpoint and reads only new files.
``feed`` controls whether files are streamed in place or staged, and the maximum micro-batch size.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketframe.sources.records import read_current_models
from marketframe.storage import Database
from marketframe.storage.files import Location
from marketframe.streaming import live
from marketframe.streaming.feeds import REPLAY_FEED, Feed
from marketframe.streaming.runner import LiveTable, start_updates


def stream_price_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    feed: Feed = REPLAY_FEED,
) -> DataFrame:
    """Upsert daily bars from a stream of overlapping, late and duplicate downloads."""
    return _process_available_batches(
        spark, data_dir, database, feed, "live_bars", live.LiveBars
    )


def stream_weekly_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    feed: Feed = REPLAY_FEED,
) -> DataFrame:
    """Incrementally update weekly bars from daily downloads, including corrections."""
    return _process_available_batches(
        spark, data_dir, database, feed, "live_weeks", live.LiveWeeklyBars
    )


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    feed: Feed = REPLAY_FEED,
) -> DataFrame:
    """Generate next-day predictions for incoming bars, rescoring on late or corrected data."""
    table_factory = partial(
        live.LiveScores, models=read_current_models(spark, data_dir)
    )
    return _process_available_batches(
        spark, data_dir, database, feed, "live_scores", table_factory
    )


def stream_macro_features(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    feed: Feed = REPLAY_FEED,
) -> DataFrame:
    """Join incoming bars to point-in-time macro observations, updating them on late releases."""
    table_factory = partial(live.LiveFeatures, with_target=False)
    return _process_available_batches(
        spark, data_dir, database, feed, "live_features", table_factory
    )


def stream_latest_releases(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    feed: Feed = REPLAY_FEED,
) -> DataFrame:
    """Maintain the latest observation per regional series as releases and revisions arrive."""
    return _process_available_batches(
        spark, data_dir, database, feed, "live_releases", live.LiveLatestReleases
    )


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    feed: Feed = REPLAY_FEED,
) -> DataFrame:
    """Incrementally update each stock's monthly forecast error as forecasts and prices arrive."""
    return _process_available_batches(
        spark, data_dir, database, feed, "live_errors", live.LiveForecastErrors
    )


def _process_available_batches(
    spark: SparkSession,
    data_dir: str,
    database: Database | None,
    feed: Feed,
    table_name: str,
    table_factory: Callable[[Database, str], LiveTable],
) -> DataFrame:
    database = database or Database.scratch(spark)
    checkpoint = Location(spark, database.path(f"{table_name}_checkpoint"))
    staging = Location(spark, database.path(f"{table_name}_staged"))
    if checkpoint.exists() and staging.exists() != bool(feed.replay_batches):
        raise ValueError(
            f"{table_name} was started with another kind of feed, and cannot change it"
        )
    table = table_factory(database, table_name)
    streams = {
        source: feed.open(spark, data_dir, source, staging.path)
        for source in table.inputs
    }
    start_updates(table, streams, checkpoint.path).awaitTermination()
    return table.read()
