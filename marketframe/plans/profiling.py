"""Jobs for data profiling and exploratory analysis before model selection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, stddev_samp

from marketframe.functions.dates import season
from marketframe.operators.columns import melt
from marketframe.operators.events import label_earnings_days
from marketframe.operators.matrix import FeatureMatrix
from marketframe.operators.peers import attach_peer_return
from marketframe.operators.returns import log_returns, return_target, simple_returns
from marketframe.operators.splits import chronological_split
from marketframe.panel import STOCKS
from marketframe.sources.context import read_market_context
from marketframe.sources.prices import (
    read_bars,
    read_closes,
    read_peer_bars,
    read_returns,
)
from marketframe.sources.records import read_events
from marketframe.sources.tables import read_table
from marketframe.stats import breakdowns, correlation, drift, quantiles, summaries
from marketframe.stats.moments import preaggregate_moments
from marketframe.universe import MARKET_INDEX, START_DATE

CONDITIONING_SERIES = ("JOBLESS", "REALOUTPUT", "INFLEXP")


def describe_feature_table(
    spark: SparkSession, data_dir: str, *, start: date = START_DATE
) -> DataFrame:
    """Compute summary statistics, including exact quartiles, per stock and numeric feature."""
    return summaries.describe(_build_feature_matrix(spark, data_dir, start))


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile bar values and returns across all stocks using approximate sketches."""
    return summaries.describe_approx(simple_returns(read_bars(spark, data_dir)))


def correlation_matrix(
    spark: SparkSession, data_dir: str, *, start: date = START_DATE
) -> DataFrame:
    """Compute pairwise correlations of the numeric features, pooled across all stocks."""
    daily_moments = preaggregate_moments(
        return_target(read_bars(spark, data_dir, start=start)), "date"
    )
    context = read_market_context(spark, data_dir, start=start)
    return correlation.correlation_matrix(context.matrix(daily_moments))


def feature_target_ranking(
    spark: SparkSession, data_dir: str, *, start: date = START_DATE
) -> DataFrame:
    """Return each stock's top ten features by training-set correlation with next-day returns."""
    train_matrix = _build_feature_matrix(spark, data_dir, start).where(
        "split = 'train'"
    )
    return correlation.rank_features(train_matrix)


def distribution_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the normality of each stock's prices, simple returns and log returns."""
    measures = {"close": "close", "simple": "returns", "log": "log_return"}
    long_df = melt(
        log_returns(read_returns(spark, data_dir)), STOCKS.by, measures, "measure"
    )
    return summaries.distribution_moments(long_df, "value", ("symbol", "measure"))


def period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each stock's returns by weekday, week, month, season and year."""
    return breakdowns.period_stats(read_returns(spark, data_dir))


def conditional_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate next-day returns by year and quintile of unemployment, output and expected inflation."""
    targets = return_target(read_closes(spark, data_dir))
    releases = read_table(spark, data_dir, "macro_releases")
    return breakdowns.conditional_stats(targets, releases, CONDITIONING_SERIES)


def event_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stock's returns on its earnings days, its competitors', and all other days."""
    labeled_df = label_earnings_days(
        read_returns(spark, data_dir).where("returns IS NOT NULL"),
        read_events(spark, data_dir),
        read_table(spark, data_dir, "instruments"),
    )
    return labeled_df.groupBy("symbol", "day_kind").agg(
        count("*").alias("n"),
        avg("returns").alias("mean"),
        avg(F.abs("returns")).alias("mean_abs"),
        stddev_samp("returns").alias("std"),
    )


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20-bin histogram of each stock's returns by season."""
    returns_df = read_returns(spark, data_dir).withColumn("season", season("date"))
    return breakdowns.histogram(returns_df, split_by=("season",))


def daily_return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate return quantiles across all stocks for each date."""
    return quantiles.daily_quantiles(read_returns(spark, data_dir))


def mean_return(
    spark: SparkSession, data_dir: str, *, start: date = START_DATE
) -> DataFrame:
    """Compute row count, date range and mean return (the baseline forecast) per stock and split."""
    split_df = chronological_split(read_returns(spark, data_dir, start=start))
    return split_df.groupBy("symbol", "split").agg(
        count("*").alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        avg("returns").alias("mean_return"),
    )


def split_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each stock's validation and test returns from its training returns."""
    return drift.split_drift(chronological_split(read_returns(spark, data_dir)))


def rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 60-bar rolling correlation between each stock's returns and market returns."""
    peer_bars = read_peer_bars(spark, data_dir)
    returns_df = attach_peer_return(
        read_returns(spark, data_dir), peer_bars, MARKET_INDEX, "market"
    )
    correlation_df = correlation.rolling_correlation(returns_df, "market", "returns")
    return correlation_df.select(*STOCKS.key, "n", "correlation")


def _build_feature_matrix(
    spark: SparkSession, data_dir: str, start: date
) -> FeatureMatrix:
    """Build a matrix of the wide feature table's numeric columns, with each row's ``split``."""
    split_df = chronological_split(
        return_target(read_bars(spark, data_dir, start=start))
    )
    return read_market_context(spark, data_dir, start=start).matrix(split_df)
