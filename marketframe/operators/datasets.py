"""Modelling datasets, composed from the other operators.

There are two ways to prevent look-ahead bias: pair each day's features with the next day's return,
or pair each day's return with the previous day's features. The two ``build_*_splits`` functions use
the second approach and all others use the first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from marketframe.functions.names import ticker_column_name
from marketframe.functions.numeric import growth
from marketframe.operators.macro import attach_macro, macro_by_day
from marketframe.operators.matrix import FeatureMatrix
from marketframe.operators.peers import attach_peer_return, peers_by_day
from marketframe.operators.returns import return_target, simple_returns
from marketframe.operators.splits import chronological_split, shared_date_split
from marketframe.operators.windows import lag_features
from marketframe.panel import STOCKS
from marketframe.sources.schemas import BAR_VALUE_COLUMNS
from marketframe.universe import MACRO_SERIES, MARKET_INDEX, PEERS

POOLED_SERIES = ("JOBLESS", "POLICYRATE")
POOLED_RETURNS = ("own_return", "previous_return", "market_return")
POOLED_FEATURES = (*POOLED_RETURNS, *(series.lower() for series in POOLED_SERIES))


def point_in_time_features(
    bars: DataFrame, releases: DataFrame, series: Sequence[str] = MACRO_SERIES
) -> DataFrame:
    """Add the next day's ``returns`` and the macroeconomic values known as of each bar's date."""
    return attach_macro(return_target(bars), releases, series)


class MarketContext:
    """Daily features shared by all stocks: point-in-time macro data and peers' same-day bars."""

    def __init__(
        self,
        releases: DataFrame,
        peer_bars: DataFrame,
        series: Sequence[str] = MACRO_SERIES,
        peers: Sequence[str] = PEERS,
    ) -> None:
        self._macro = macro_by_day(releases, series)
        self._peers = peers_by_day(peer_bars, peers)

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the context columns to ``df``. Call this last to avoid shuffling wide rows."""
        return self._peers.attach(self._macro.attach(df))

    def matrix(self, df: DataFrame | FeatureMatrix) -> FeatureMatrix:
        """Return the numeric columns of ``attach`` as a packed matrix, without widening the rows."""
        return self._peers.extend(self._macro.extend(FeatureMatrix.of(df)))


def build_feature_table(bars: DataFrame, context: MarketContext) -> DataFrame:
    """Build the wide feature table: each bar with the next day's ``returns`` and market context."""
    return context.attach(return_target(bars))


def build_return_splits(bars: DataFrame) -> DataFrame:
    """Pair each day's ``returns`` with the previous day's bar and add a chronological ``split``."""
    return chronological_split(lag_features(simple_returns(bars), BAR_VALUE_COLUMNS))


def build_lagged_feature_splits(bars: DataFrame, context: MarketContext) -> DataFrame:
    """Extend ``build_return_splits`` with the market context as of the previous bar's date.

    The date is lagged instead of the context, so no wide rows pass through a window. Partitions are
    sorted by date, so Parquet run-length encodes a day's context instead of repeating it per stock.
    """
    lagged = build_return_splits(bars).withColumns(
        {"_date": col("date"), "date": STOCKS.lag("date")}
    )
    # Spark eliminates a sort below a join unless a nondeterministic filter sits between them.
    sorted_by_date = lagged.sortWithinPartitions("date").where(
        spark_partition_id() >= 0
    )
    wide = context.attach(sorted_by_date)
    return wide.withColumn("date", col("_date")).drop("_date")


def build_pooled_features(
    closes: DataFrame, days: DataFrame, peer_bars: DataFrame, releases: DataFrame
) -> DataFrame:
    """Build ``POOLED_FEATURES``, ``target`` and ``split`` for a single model across all stocks.

    Split boundaries are based on the distinct dates in ``days``. Rows are dropped if they contain
    nulls or their target falls in the next split.
    """
    stock_returns = closes.withColumns(
        {
            "own_return": growth("close", STOCKS.lag("close")),
            "previous_return": growth(STOCKS.lag("close"), STOCKS.lag("close", 2)),
            "target": growth(STOCKS.lead("close"), "close"),
        }
    )
    features = shared_date_split(stock_returns, days, gap=1)
    features = attach_peer_return(features, peer_bars, MARKET_INDEX, "market_return")
    features = attach_macro(features, releases, POOLED_SERIES).withColumnsRenamed(
        {
            ticker_column_name("value", series): series.lower()
            for series in POOLED_SERIES
        }
    )
    return features.select(*STOCKS.key, *POOLED_FEATURES, "target", "split").dropna()
