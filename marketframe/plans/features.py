"""Jobs that derive features and targets from each stock's own bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from marketframe.functions.numeric import VARIANCE_TRANSFORMS, stabilized
from marketframe.operators import calendars, resample, returns, smoothing, windows
from marketframe.panel import STOCKS
from marketframe.sources.prices import (
    read_bars,
    read_closes,
    read_returns,
    read_trading_days,
)
from marketframe.sources.tables import read_table
from marketframe.universe import HOME_COUNTRY


def log_and_cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple, log and cumulative returns for each bar."""
    with_log_returns = returns.log_returns(read_returns(spark, data_dir))
    return returns.cumulative_returns(with_log_returns).drop("close")


def horizon_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day, week and month forward returns, plus the monthly return on smoothed prices."""
    return returns.horizon_targets(read_closes(spark, data_dir)).drop("close")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract date parts and the season from each stock's trading days."""
    return calendars.calendar_features(read_trading_days(spark, data_dir))


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add holiday flag and proximity features to each trading day, based on the stock's country."""
    countries = read_table(spark, data_dir, "instruments").select("symbol", "country")
    days = read_trading_days(spark, data_dir).join(countries, "symbol", "left")
    holidays = read_table(spark, data_dir, "holidays")
    return calendars.holiday_features(days.fillna({"country": HOME_COUNTRY}), holidays)


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar rolling mean, standard deviation and range of each stock's closes."""
    return windows.rolling_stats(read_closes(spark, data_dir)).drop("close")


def expanding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each close with the stock's expanding-window mean and standard deviation."""
    return windows.expanding_stats(read_closes(spark, data_dir)).drop("close")


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing OHLC prices in each stock's daily bars."""
    return windows.forward_fill(
        read_bars(spark, data_dir), ("open", "high", "low", "close")
    )


def impute_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing closes and returns with the mean of the previous five bars and flag them."""
    imputed = windows.impute_rolling_mean(
        read_returns(spark, data_dir), ("close", "returns")
    )
    return imputed.select(
        *STOCKS.key, "close", "close_imputed", "returns", "returns_imputed"
    )


def difference_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take first, second and lag-5 differences of closes to remove trend and weekly seasonality."""
    return read_closes(spark, data_dir).select(
        *STOCKS.key,
        windows.difference("close").alias("first_diff"),
        windows.difference("close", order=2).alias("second_diff"),
        windows.difference("close", lag=5).alias("weekly_diff"),
    )


def stabilize_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply log, square-root and cube-root transforms to close and volume."""
    transformed_cols = (
        stabilized(col_name, transform).alias(f"{transform}_{col_name}")
        for col_name in ("close", "volume")
        for transform in VARIANCE_TRANSFORMS
    )
    return read_bars(spark, data_dir).select(*STOCKS.key, *transformed_cols)


def regularize_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each stock's bars to weekdays, forward-filling the close but not the volume."""
    close_date = when(isnotnull("close"), col("date")).alias("close_date")
    bars = read_bars(spark, data_dir).select(*STOCKS.key, "close", close_date, "volume")
    return resample.resample_to_weekdays(bars, ("close", "close_date"))


def downsample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each stock's daily bars into weekly and monthly bars."""
    return resample.downsample(read_bars(spark, data_dir))


def exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to closes, with and without a trend component."""
    return smoothing.exponential_smoothing(read_closes(spark, data_dir))


def holt_winters_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample closes to weekdays and estimate Holt-Winters level, trend and weekly seasonality."""
    return smoothing.holt_winters(resample.weekday_series(read_closes(spark, data_dir)))
