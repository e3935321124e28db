"""Exponential smoothing: sequential within a series, parallel across series."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from marketframe.operators.kernels import Columns, apply_per_series
from marketframe.panel import STOCKS, Panel


def exponential_smoothing(
    df: DataFrame,
    column: str = "close",
    *,
    alpha: float = 0.3,
    beta: float = 0.1,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Compute simple smoothing (``smoothed``) and Holt's ``level``, ``trend``, ``next_forecast``.

    ``alpha`` and ``beta`` are the smoothing factors for the level and the trend. Rows where
    ``column`` is null are dropped.
    """
    smoothed = apply_per_series(
        df.where(isnotnull(column)),
        partial(_holt, alpha=alpha, beta=beta),
        (panel.time, column),
        "_time DATE, smoothed DOUBLE, level DOUBLE, trend DOUBLE",
        panel,
    ).withColumnRenamed("_time", panel.time)
    return smoothed.withColumn("next_forecast", col("level") + col("trend"))


def holt_winters(
    df: DataFrame,
    column: str = "close",
    *,
    period: int = 5,
    alpha: float = 0.3,
    beta: float = 0.1,
    gamma: float = 0.2,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Compute additive ``level``, ``trend`` and ``seasonal``, and the one-step forecast ``fitted``.

    Each series must be regularly spaced with no gaps, as returned by ``weekday_series``. The first
    period only initializes the state, and series shorter than two periods are dropped.
    """
    return apply_per_series(
        df,
        partial(_holt_winters, period=period, alpha=alpha, beta=beta, gamma=gamma),
        (panel.time, column),
        "_time DATE, level DOUBLE, trend DOUBLE, seasonal DOUBLE, fitted DOUBLE",
        panel,
    ).withColumnRenamed("_time", panel.time)


def _holt(days: np.ndarray, values: np.ndarray, alpha: float, beta: float) -> Columns:
    smoothed = level = float(values[0])
    trend = 0.0
    states = [(smoothed, level, trend)]
    for value in values[1:].tolist():
        smoothed += alpha * (value - smoothed)
        residual = value - level - trend
        level += trend + alpha * residual
        trend += alpha * beta * residual
        states.append((smoothed, level, trend))
    return {
        "_time": days,
        **dict(zip(("smoothed", "level", "trend"), np.array(states).T)),
    }


def _holt_winters(
    days: np.ndarray,
    values: np.ndarray,
    period: int,
    alpha: float,
    beta: float,
    gamma: float,
) -> Columns:
    output_columns = ("level", "trend", "seasonal", "fitted")
    if len(values) < 2 * period:
        return dict.fromkeys(("_time", *output_columns), [])

    level, trend = float(values[:period].mean()), 0.0
    seasonals = (values[:period] - level).tolist()
    states = [(level, trend, seasonal, np.nan) for seasonal in seasonals]
    for step, value in enumerate(values[period:].tolist()):
        phase = step % period
        fitted = level + trend + seasonals[phase]
        residual = value - fitted
        level += trend + alpha * residual
        trend += alpha * beta * residual
        seasonals[phase] += gamma * residual
        states.append((level, trend, seasonals[phase], fitted))
    return {"_time": days, **dict(zip(output_columns, np.array(states).T))}
