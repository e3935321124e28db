"""Decompose a series into trend, seasonal and residual components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, expr, get, when

from marketframe.panel import STOCKS, Panel

COMPONENTS = ("trend", "seasonal", "residual")


def seasonal_decompose(
    df: DataFrame, value: str, period: int = 5, *, panel: Panel = STOCKS
) -> DataFrame:
    """Add the classical additive ``trend``, ``seasonal`` and ``residual`` components of ``value``.

    Series must be regularly spaced with no gaps, like the output of ``weekday_series``. Series
    shorter than two periods are dropped. The trend is a centred moving average, so the components
    have look-ahead bias and must not be used as features.
    """
    half_window = period // 2

    def moving_average(start: int, end: int) -> Column:
        return avg(value).over(panel.ordered.rowsBetween(start, end))

    if period % 2:
        centred_avg = moving_average(-half_window, half_window)
    else:
        # An even period has no middle row, so average the two nearest windows.
        centred_avg = (
            moving_average(-half_window, half_window - 1)
            + moving_average(1 - half_window, half_window)
        ) / 2
    position = col("_position")
    length = col("_length")
    trend_df = (
        df.withColumns(
            {
                "trend": centred_avg,
                "_position": panel.position(),
                "_length": panel.length(),
            }
        )
        .where(length >= 2 * period)
        .withColumn(
            "trend",
            when(position.between(half_window + 1, length - half_window), col("trend")),
        )
    )

    detrended = col(value) - col("trend")
    phase = position % period
    effects = {
        f"_effect{index}": avg(when(phase == index, detrended)).over(panel.whole)
        for index in range(period)
    }
    seasonal = get(array(*effects), phase) - expr(" + ".join(effects)) / period
    return (
        trend_df.withColumns(effects)
        .withColumn("seasonal", seasonal)
        .withColumn("residual", detrended - col("seasonal"))
        .drop("_position", "_length", *effects)
    )
