"""Autocorrelation, partial autocorrelation and autoregressive models for each series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, get, posexplode_outer, sqrt

from marketframe.functions.numeric import Z_95
from marketframe.panel import STOCKS, Panel
from marketframe.stats.least_squares import least_squares

# Durbin-Levinson recursion over `acfs`. Each step increases the autoregression order by one; the
# last coefficient at each order is the partial autocorrelation for that lag.
_DURBIN_LEVINSON_SQL = """
    aggregate(
        acfs,
        CAST(struct(array(), array(), 1)
             AS STRUCT<phi: ARRAY<DOUBLE>, pacf: ARRAY<DOUBLE>, unexplained: DOUBLE>),
        (fit, acf) -> aggregate(
            transform(fit.phi, (phi, j) -> phi * acfs[size(fit.phi) - 1 - j]),
            acf / fit.unexplained,
            (rest, explained) -> rest - explained / fit.unexplained,
            pacf -> struct(
                zip_with(fit.phi, reverse(fit.phi), (a, b) -> a - pacf * b) || array(pacf) AS phi,
                fit.pacf || array(pacf) AS pacf,
                fit.unexplained * (1 - pacf * pacf) AS unexplained)),
        fit -> fit.pacf)
"""


def acf(
    df: DataFrame,
    value: str = "returns",
    max_lag: int = 20,
    *,
    min_range: float = 0.0,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Compute the autocorrelation of each series' non-null values for each ``lag`` below ``n``.

    ``acf`` is null if the series is constant or its range is below ``min_range``. ``band`` is the
    95% confidence bound for white noise, and ``significant`` flags the lags that exceed it.
    """
    acf_df = _autocorrelations(df, value, max_lag, min_range, panel)
    return _explode_lags(acf_df, "acfs", "acf", panel)


def pacf(
    df: DataFrame,
    value: str = "returns",
    max_lag: int = 20,
    *,
    min_values: int = 50,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Compute partial autocorrelations in the format of ``acf``. Skips short or constant series."""
    acf_df = _autocorrelations(df, value, max_lag, 0.0, panel)
    valid_df = acf_df.where((col("n") >= min_values) & col("varies"))
    return _explode_lags(
        valid_df.withColumn("pacfs", expr(_DURBIN_LEVINSON_SQL)), "pacfs", "pacf", panel
    )


def autoregression(
    df: DataFrame,
    value: str = "returns",
    order: int = 5,
    *,
    min_rows: int = 30,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Regress ``value`` on its first ``order`` lags per series, using the ``n`` complete rows.

    Returns ``intercept``, ``phi_<lag>`` and ``residual_std``, all null if the fit is not unique.
    """
    lags = {f"phi_{lag}": panel.lag(value, lag) for lag in range(1, order + 1)}
    fits = least_squares(df.withColumns(lags), value, list(lags), panel.by)
    estimates = [
        get("coefficients", index).alias(name)
        for index, name in enumerate(["intercept", *lags])
    ]
    return fits.where(col("n") >= min_rows).select(
        *panel.by, "n", *estimates, "residual_std"
    )


def _autocorrelations(
    df: DataFrame, value: str, max_lag: int, min_range: float, panel: Panel
) -> DataFrame:
    """Compute ``n``, ``varies`` and the ``acfs`` array for each series in a single pass."""
    lags = {f"_lag{lag}": panel.lag("_value", lag) for lag in range(1, max_lag + 1)}
    lagged_df = (
        df.select(*panel.key, col(value).alias("_value"))
        .where("_value IS NOT NULL")
        .withColumns({**lags, "_mean": avg("_value").over(panel.whole)})
    )
    products_sql = ", ".join(f"sum((_value - _mean) * ({lag} - _mean))" for lag in lags)
    value_range = F.max("_value") - F.min("_value")
    sums_df = lagged_df.groupBy(*panel.by).agg(
        count("*").alias("n"),
        ((value_range > 0) & (value_range >= min_range)).alias("varies"),
        expr("sum((_value - _mean) * (_value - _mean))").alias("squares"),
        expr(f"array({products_sql})").alias("products"),
    )
    acfs = expr(
        "transform(products, product -> if(varies, try_divide(product, squares), NULL))"
    )
    return sums_df.select(*panel.by, "n", "varies", acfs.alias("acfs"))


def _explode_lags(
    df: DataFrame, array_col: str, output_col: str, panel: Panel
) -> DataFrame:
    band = Z_95 / sqrt("n")
    lags_df = df.select(
        *panel.by, "n", posexplode_outer(array_col).alias("index", output_col)
    )
    return lags_df.select(
        *panel.by,
        (col("index") + 1).alias("lag"),
        "n",
        output_col,
        band.alias("band"),
        (F.abs(output_col) > band).alias("significant"),
    ).where("lag < n")
