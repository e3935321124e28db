"""Jobs that enrich each trading day with macroeconomic, market and fundamental data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.numeric import safe_divide
from marketframe.operators import events, indicators, macro, peers
from marketframe.operators.returns import simple_returns
from marketframe.panel import STOCKS
from marketframe.sources.prices import (
    daily_bars,
    add_trading_date,
    read_closes,
    read_peer_bars,
    read_returns,
    read_trading_days,
)
from marketframe.sources.records import read_events
from marketframe.sources.tables import read_table
from marketframe.stats.quantiles import attach_daily_median
from marketframe.storage import materialize
from marketframe.universe import COMMODITIES, INDICES, MACRO_SERIES

RATE_SPREADS = {
    "mortgage_spread": ("HOME30", "HOME15"),
    "real_rate": ("POLICYRATE", "INFLEXP"),
}


def attach_macro_latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each macro series' latest period published strictly before each trading day."""
    releases = read_table(spark, data_dir, "macro_releases")
    days = read_trading_days(spark, data_dir)
    return macro.attach_macro(
        days, releases, MACRO_SERIES, strict=True, latest_period=True
    )


def join_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join macro releases on publication date, leaving nulls on trading days with no release."""
    releases = read_table(spark, data_dir, "macro_releases")
    return macro.join_releases(
        read_trading_days(spark, data_dir), releases, MACRO_SERIES
    )


def attach_macro_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join macro releases on their exact publication date and forward-fill per stock."""
    releases = read_table(spark, data_dir, "macro_releases")
    return macro.attach_macro_exact(
        read_trading_days(spark, data_dir), releases, MACRO_SERIES
    )


def attach_regional_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join the latest published value of each stock's regional series to its trading days."""
    return macro.attach_regional(
        read_trading_days(spark, data_dir),
        read_table(spark, data_dir, "instruments"),
        read_table(spark, data_dir, "regional_releases"),
    )


def lookahead_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often joining on period instead of publication date causes look-ahead bias."""
    releases = read_table(spark, data_dir, "macro_releases")
    return macro.lookahead_audit(read_trading_days(spark, data_dir), releases)


def recession_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a point-in-time recession flag based on the initial releases of real output."""
    releases = read_table(spark, data_dir, "macro_releases")
    return indicators.attach_recession(
        read_trading_days(spark, data_dir), releases, "REALOUTPUT"
    )


def rate_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the point-in-time mortgage term spread, real rate and year-over-year inflation."""
    releases = read_table(spark, data_dir, "macro_releases")
    spreads = indicators.attach_spreads(
        read_trading_days(spark, data_dir), releases, RATE_SPREADS
    )
    return indicators.attach_yearly_change(spreads, releases, "PRICEIDX", "inflation")


def attach_peers(
    spark: SparkSession, data_dir: str, *, symbols: Sequence[str] = COMMODITIES
) -> DataFrame:
    """Join the same-day close and return of peer instruments (commodities by default)."""
    days = read_trading_days(spark, data_dir)
    peer_bars = read_peer_bars(spark, data_dir)
    return peers.attach_peers(days, peer_bars, symbols, ("close", "returns"))


def relative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's daily excess return over each index."""
    returns = read_returns(spark, data_dir).drop("close")
    return peers.relative_returns(returns, read_peer_bars(spark, data_dir), INDICES)


def industry_peer_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the same-day returns of each stock's industry peers, overall and survivors only."""
    raw_bars = read_table(spark, data_dir, "price_bars")
    returns = simple_returns(daily_bars(raw_bars)).select(*STOCKS.key, "returns")
    max_date = add_trading_date(raw_bars).agg(F.max("date")).first()[0]
    return peers.competitor_returns(
        returns, read_table(spark, data_dir, "instruments"), max_date
    )


def latest_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each company's latest reported earnings, cash and dividend to its trading days."""
    days = read_trading_days(spark, data_dir)
    return events.latest_fundamentals(days, read_events(spark, data_dir))


def event_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days since the last and until the next announced earnings report and dividend."""
    return events.event_distance(
        read_trading_days(spark, data_dir), read_events(spark, data_dir)
    )


def trailing_pe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily trailing P/E ratio, both absolute and relative to the market median."""
    ratios = events.price_earnings(
        read_closes(spark, data_dir), read_events(spark, data_dir)
    )
    with_median = attach_daily_median(
        materialize(ratios.drop("close")), "pe", "market_pe"
    )
    return with_median.withColumn("relative_pe", safe_divide("pe", "market_pe"))


def commodity_period_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each commodity's price per company earnings period, as a proxy for input costs."""
    periods = events.earnings_periods(read_events(spark, data_dir))
    peer_bars = read_peer_bars(spark, data_dir)
    means = events.period_average(periods, peer_bars, COMMODITIES, "commodity")
    return means.select(
        "symbol", "period_end", "commodity", "period_start", "n", "mean_close"
    )
