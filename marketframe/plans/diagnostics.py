"""Jobs that check each series against the assumptions of time-series models."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators.columns import melt
from marketframe.operators.resample import weekday_series
from marketframe.panel import STOCKS
from marketframe.sources.prices import (
    read_close_series,
    read_closes,
    read_peer_bars,
    read_returns,
)
from marketframe.sources.tables import read_table
from marketframe.stats import cointegration, decomposition, stationarity
from marketframe.stats.autocorrelation import acf, autoregression, pacf
from marketframe.stats.drift import variance_segments
from marketframe.stats.pairs import screen_pairs
from marketframe.universe import INDICES

# Decomposing a constant price leaves only floating-point noise, well below this threshold.
_MIN_VALUE_RANGE = 1e-8


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ACF of each stock's returns at lags 1 to 20, with a significance band."""
    return acf(read_returns(spark, data_dir))


def partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial autocorrelation (PACF) of each stock's returns."""
    return pacf(read_returns(spark, data_dir))


def ar_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(5) model to each stock's returns."""
    return autoregression(read_returns(spark, data_dir))


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller stationarity test on each stock's closes and returns."""
    measures = {"close": "close", "returns": "returns"}
    long_df = melt(read_returns(spark, data_dir), STOCKS.key, measures, "measure")
    return stationarity.adf_test(long_df, "value", panel=STOCKS.per("measure"))


def difference_until_stationary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference each stock's closes until the series is stationary."""
    return stationarity.difference_until_stationary(read_closes(spark, data_dir))


def index_cointegration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each stock for cointegration with each index."""
    closes = read_closes(spark, data_dir)
    return cointegration.index_cointegration(
        closes, read_peer_bars(spark, data_dir), INDICES
    )


def industry_pair_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen same-industry pairs for prices that are highly correlated but not cointegrated."""
    return screen_pairs(
        read_closes(spark, data_dir), read_table(spark, data_dir, "instruments")
    )


def variance_change_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each stock's returns at variance changepoints."""
    return variance_segments(read_returns(spark, data_dir))


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample closes to weekdays and decompose them into trend, seasonality and residual."""
    series = weekday_series(read_close_series(spark, data_dir)).withColumnRenamed(
        "close", "value"
    )
    return decomposition.seasonal_decompose(series, "value")


def component_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ACF of each decomposition component to check for remaining structure."""
    components = {name: name for name in decomposition.COMPONENTS}
    long_df = melt(
        seasonal_decompose(spark, data_dir), STOCKS.key, components, "component"
    )
    acf_df = acf(
        long_df, "value", 10, min_range=_MIN_VALUE_RANGE, panel=STOCKS.per("component")
    )
    return acf_df.drop("band", "significant")
