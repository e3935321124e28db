"""Save reusable feature groups and assemble a training set from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketframe.functions.names import ticker_column_name
from marketframe.functions.numeric import safe_divide
from marketframe.operators import events, indicators
from marketframe.operators.asof import asof_join
from marketframe.operators.calendars import calendar_features
from marketframe.operators.daily import DAY_COLUMN, DailyTable, DaySpan
from marketframe.operators.macro import attach_macro
from marketframe.operators.peers import attach_peers
from marketframe.operators.returns import return_target, simple_returns
from marketframe.panel import STOCKS
from marketframe.plans.enrichment import RATE_SPREADS
from marketframe.sources.prices import read_closes, read_peer_bars
from marketframe.sources.records import read_events
from marketframe.sources.tables import read_table
from marketframe.stats.quantiles import attach_daily_median
from marketframe.storage import Database, materialize
from marketframe.universe import (
    COMMODITIES,
    EXCHANGE_RATES,
    INDICES,
    LARGE_STOCKS,
    MACRO_SERIES,
    PEERS,
    START_DATE,
)

_PEER_CLOSES = [
    ticker_column_name("close", peer) for peer in (*EXCHANGE_RATES, *LARGE_STOCKS)
]
_INDEX_RETURNS = {
    ticker_column_name("excess", index): ticker_column_name("returns", index)
    for index in INDICES
}


def build_feature_store(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    start: date = START_DATE,
) -> DataFrame:
    """Save five point-in-time feature groups and join them to each bar and its next-day return.

    ``features_economy``, ``features_market`` and ``features_calendar`` have a row per trading day;
    ``features_financials`` has one per bar, and ``features_commodities`` one per stock and
    completed earnings period. All cover the full history. The training set begins at ``start``.
    """
    releases = read_table(spark, data_dir, "macro_releases")
    peer_bars = materialize(
        read_peer_bars(spark, data_dir).select(*STOCKS.key, "close")
    )
    reports = materialize(read_events(spark, data_dir))
    bars = return_target(
        simple_returns(read_closes(spark, data_dir), name="own_return")
    )
    bars = materialize(events.price_earnings(bars, reports))
    days = materialize(bars.select("date").distinct())

    save = (database or Database.scratch(spark)).save
    macro = save(
        "features_economy",
        _build_macro_features(days, releases),
        "The economy as known each day.",
    )
    market = save(
        "features_market",
        _build_market_features(days, peer_bars),
        "Peers' closes, indices' returns.",
    )
    calendar = save(
        "features_calendar", calendar_features(days).drop("midnight"), "Date parts."
    )
    financials = save(
        "features_financials",
        _build_fundamental_features(bars, reports),
        "Reports known each day.",
    )
    costs = save(
        "features_commodities",
        _build_cost_features(peer_bars, reports),
        "Mean commodity prices over each earnings period, dated by the period's end.",
    )

    df = bars.where(col("date") >= start).select(
        *STOCKS.key, "close", "returns", "own_return"
    )
    df = asof_join(df.join(financials, STOCKS.key), costs)
    date_range = DaySpan.measure(days, "date")
    for feature_group in (macro, market, calendar):
        df = DailyTable(
            feature_group.withColumnRenamed("date", DAY_COLUMN), date_range
        ).attach(df)
    return df.select(
        *(*STOCKS.key, "close", "returns", *macro.columns[1:], *_PEER_CLOSES),
        *(
            (col("own_return") - col(r)).alias(name)
            for name, r in _INDEX_RETURNS.items()
        ),
        *(name for name in financials.columns[2:] if not name.startswith("days_")),
        *costs.columns[2:],
        *(name for name in financials.columns if name.startswith("days_")),
        *calendar.columns[1:],
    )


def _build_macro_features(days: DataFrame, releases: DataFrame) -> DataFrame:
    df = indicators.attach_recession(days, releases, "REALOUTPUT")
    df = indicators.attach_spreads(df, releases, RATE_SPREADS)
    df = indicators.attach_yearly_change(df, releases, "PRICEIDX", "inflation")
    value_cols = (ticker_column_name("value", series) for series in MACRO_SERIES)
    return attach_macro(df, releases, MACRO_SERIES).select(
        "date", *value_cols, "in_recession", *RATE_SPREADS, "inflation"
    )


def _build_market_features(days: DataFrame, peer_bars: DataFrame) -> DataFrame:
    df = attach_peers(days, peer_bars, PEERS)
    return df.select("date", *_PEER_CLOSES, *_INDEX_RETURNS.values())


def _build_fundamental_features(bars: DataFrame, reports: DataFrame) -> DataFrame:
    df = attach_daily_median(bars.select(*STOCKS.key, "pe"), "pe", "market_pe")
    df = events.latest_fundamentals(df, reports).select(
        *(*STOCKS.key, "earnings", "cash", "dividend", "pe", "market_pe"),
        safe_divide("pe", "market_pe").alias("relative_pe"),
    )
    return events.event_distance(df, reports)


def _build_cost_features(peer_bars: DataFrame, reports: DataFrame) -> DataFrame:
    means = events.period_average(
        events.earnings_periods(reports), peer_bars, COMMODITIES
    )
    wide = (
        means.groupBy("symbol", "period_end")
        .pivot("peer", list(COMMODITIES))
        .max("mean_close")
    )
    return wide.toDF(
        *STOCKS.key, *(ticker_column_name("cost", name) for name in COMMODITIES)
    )
