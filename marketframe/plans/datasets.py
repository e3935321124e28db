"""Jobs that build, store and maintain the modelling datasets."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketframe.functions.dates import midnight
from marketframe.operators.columns import union_by_name
from marketframe.operators.datasets import (
    build_feature_table,
    build_lagged_feature_splits,
    point_in_time_features,
    build_pooled_features,
    build_return_splits,
)
from marketframe.operators.returns import log_returns
from marketframe.operators.splits import SPLITS, chronological_split
from marketframe.panel import STOCKS
from marketframe.sources.context import read_market_context
from marketframe.sources.prices import (
    daily_bars,
    add_trading_date,
    read_bars,
    read_closes,
    read_peer_bars,
    read_returns,
)
from marketframe.sources.tables import read_table
from marketframe.storage import Database
from marketframe.storage.splits import save_splits, split_table_name, splits_version
from marketframe.streaming.live import LiveFeatures
from marketframe.universe import START_DATE


def point_in_time_dataset(
    spark: SparkSession, data_dir: str, *, database: Database | None = None
) -> DataFrame:
    """Save closes with point-in-time macro features, the next-day return and a split label."""
    releases = read_table(spark, data_dir, "macro_releases")
    df = point_in_time_features(
        chronological_split(read_closes(spark, data_dir)), releases
    )
    return (database or Database.scratch(spark)).save(
        "point_in_time",
        df.select(*(name for name in df.columns if name != "split"), "split"),
        "Closes and the economic figures known on their day. Target: the next day's return.",
    )


def curate_feature_table(
    spark: SparkSession, data_dir: str, *, start: date = START_DATE
) -> DataFrame:
    """Build the wide feature table: bars, next-day returns, ten macro series and fifteen peers."""
    context = read_market_context(spark, data_dir, start=start)
    return build_feature_table(read_bars(spark, data_dir, start=start), context)


def save_return_splits(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    start: date = START_DATE,
) -> DataFrame:
    """Save daily returns with the previous day's bar as train, val and test tables."""
    splits = build_return_splits(read_bars(spark, data_dir, start=start))
    return save_splits(database or Database.scratch(spark), splits)


def save_feature_splits(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    start: date = START_DATE,
) -> DataFrame:
    """Save daily returns with the wide table's features lagged by one bar, one table per split.

    The tables are ``wide_train``, ``wide_val`` and ``wide_test``.
    """
    context = read_market_context(spark, data_dir, start=start)
    splits = build_lagged_feature_splits(
        read_bars(spark, data_dir, start=start), context
    )
    details = "Target: the day's return. Features: the previous bar with its economy and peers."
    descriptions = {
        split: f"The {split} rows of each stock. {details}" for split in SPLITS
    }
    return (database or Database.scratch(spark)).save_parts(
        "wide", splits, "split", descriptions
    )


def table_metadata(
    spark: SparkSession, data_dir: str, *, database: Database | None = None
) -> DataFrame:
    """Save the three split tables and return their column metadata from the catalog."""
    database = database or Database.scratch(spark)
    save_return_splits(spark, data_dir, database=database)
    return union_by_name(database.describe(split_table_name(split)) for split in SPLITS)


def dataset_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    fetched_before: datetime = datetime(2023, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Save a snapshot of closes, overwrite it with all data, roll back and return every version."""
    raw_bars = read_table(spark, data_dir, "price_bars")
    snapshot = daily_bars(raw_bars.where(col("fetched_at") < fetched_before))

    database = database or Database.scratch(spark)
    table = database.versioned("closes")
    database.save(
        "closes", snapshot.select(*STOCKS.key, "close"), f"As of {fetched_before}."
    )
    initial_version = table.current_version()
    database.save(
        "closes", read_returns(spark, data_dir), "All closes with their daily returns."
    )
    database.restore("closes", initial_version)

    all_versions = union_by_name(
        table.read(version).withColumn("version", lit(version))
        for version in table.history()
    )
    is_current = (col("version") == table.current_version()).alias("is_current")
    return all_versions.select("version", *STOCKS.key, "close", "returns", is_current)


def rollback_return_splits(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    start: date = START_DATE,
    fetched_before: datetime = datetime(2023, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Save the three split tables, overwrite them with more rows and columns, then roll all back.

    Returns the tables' contents, queried through SQL, and their descriptions after each step.
    """
    raw_bars = read_table(spark, data_dir, "price_bars")
    database = database or Database.scratch(spark)

    def query_splits() -> DataFrame:
        return union_by_name(
            spark.sql(
                "SELECT :version AS version, *, :split AS split, :text AS description "
                "FROM IDENTIFIER(:name)",
                args={
                    "version": splits_version(database),
                    "split": split,
                    "text": database.description(split_table_name(split)),
                    "name": database.qualified(split_table_name(split)),
                },
            )
            for split in SPLITS
        )

    snapshot = daily_bars(
        raw_bars.where(col("fetched_at") < fetched_before), start=start
    )
    save_splits(
        database,
        build_return_splits(snapshot),
        note=f"As of {fetched_before:%Y-%m-%d}.",
    )
    initial_state = query_splits()
    initial_version = splits_version(database)
    full = build_return_splits(
        log_returns(daily_bars(raw_bars, start=start), name="log_returns")
    )
    save_splits(
        database,
        full,
        note="All downloads, with the day's log return as another target.",
    )
    updated_state = query_splits()
    database.restore(split_table_name("train"), initial_version)
    states = union_by_name([initial_state, updated_state, query_splits()])
    return states.select(
        *initial_state.columns[:-2], "log_returns", "split", "description"
    )


def refresh_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    fetched_since: datetime = datetime(2023, 10, 1, tzinfo=UTC),
    published_since: date = date(2023, 9, 1),
) -> DataFrame:
    """Incrementally update the point-in-time feature table and label each row's change type.

    If the table does not exist, it is first backfilled from bars and releases before the cutoffs.
    """
    raw_bars = read_table(spark, data_dir, "price_bars")
    releases = read_table(spark, data_dir, "macro_releases")
    is_new_bar = col("fetched_at") >= fetched_since
    is_new_release = col("realtime_start") >= midnight(lit(published_since))

    features = LiveFeatures(database or Database.scratch(spark), "refreshed_features")
    if not features.table.exists():
        features.update(raw_bars.where(~is_new_bar), releases.where(~is_new_release))
    previous_version = features.table.current_version()
    features.update(raw_bars.where(is_new_bar), releases.where(is_new_release))
    return features.table.read_with_outcome(previous_version)


def pooled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a null-free dataset of five features and a next-day target, with global split dates."""
    raw_bars = read_table(spark, data_dir, "price_bars")
    return build_pooled_features(
        daily_bars(raw_bars).select(*STOCKS.key, "close"),
        add_trading_date(raw_bars),
        read_peer_bars(spark, data_dir),
        read_table(spark, data_dir, "macro_releases"),
    )
