"""Evaluate published forecasts against actuals.

``forecasts`` has one row per symbol, run and day, with the prediction in ``returns``.
``actuals`` has one row per symbol and day, with the realized return in ``returns``. Both grow with
the market, so neither is broadcast. Shuffling by symbol and day spreads a heavily forecast stock
over many tasks, and adaptive query execution splits any partitions that are still skewed.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    ceil,
    col,
    count,
    count_distinct,
    datediff,
    isnotnull,
    row_number,
    struct,
    try_divide,
    var_pop,
    when,
)

from marketframe.functions.aggregates import error_metrics, varies
from marketframe.functions.dates import is_weekend
from marketframe.panel import STOCKS

RUN_KEYS = ("symbol", "run_id")


def with_actuals(
    forecasts: DataFrame, actuals: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``actual`` onto non-null forecasts. By default, drop forecasts that have no actual."""
    non_null_actuals_df = actuals.select(
        *STOCKS.key, col("returns").alias("actual")
    ).dropna(subset="actual")
    return forecasts.where("returns IS NOT NULL").join(
        non_null_actuals_df.hint("merge"), STOCKS.key, how
    )


def forecast_vs_actual(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Join each forecast to that day's ``actual`` and the stock's ``mean_actual``.

    Forecasts with no matching row, such as weekends, are dropped. The mean is a baseline: a model
    that does not beat it has no predictive skill.
    """
    actuals_with_mean_df = actuals.select(
        *STOCKS.key,
        col("returns").alias("actual"),
        avg("returns").over(Window.partitionBy("symbol")).alias("mean_actual"),
    )
    return forecasts.join(actuals_with_mean_df.hint("merge"), STOCKS.key).select(
        *RUN_KEYS,
        "date",
        "returns",
        "returns_lower",
        "returns_upper",
        "actual",
        "mean_actual",
    )


def forecast_metrics(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute error metrics, prediction interval ``coverage`` and ``variance_ratio`` per run.

    A ratio near zero indicates nearly constant predictions.
    """
    has_bounds = isnotnull("returns_lower") & isnotnull("returns_upper")
    is_covered = col("actual").between(col("returns_lower"), col("returns_upper"))
    variance_ratio = try_divide(var_pop("returns"), var_pop("actual"))
    return (
        with_actuals(forecasts, actuals)
        .groupBy(*RUN_KEYS)
        .agg(
            count("*").alias("n"),
            *error_metrics("returns", "actual"),
            avg(when(has_bounds, is_covered.cast("double"))).alias("coverage"),
            when(varies("actual"), variance_ratio).alias("variance_ratio"),
        )
    )


def error_by_horizon(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Aggregate errors across runs by ``step``, the calendar days since the training cutoff."""
    return (
        with_actuals(forecasts, actuals)
        .groupBy(datediff("date", "trained_to").alias("step"))
        .agg(
            count("*").alias("n"),
            count_distinct("symbol").alias("symbols"),
            *error_metrics("returns", "actual"),
        )
    )


def weekend_effect(forecasts: DataFrame) -> DataFrame:
    """Compute each run's weekday, weekend and overall mean forecast, and its peak date."""
    weekend_returns = when(is_weekend("date"), col("returns"))
    weekday_returns = when(~is_weekend("date"), col("returns"))
    run_stats_df = (
        forecasts.where("returns IS NOT NULL")
        .groupBy(*RUN_KEYS)
        .agg(
            count(weekday_returns).alias("weekday_rows"),
            count(weekend_returns).alias("weekend_rows"),
            avg(weekday_returns).alias("weekday_mean"),
            avg(weekend_returns).alias("weekend_mean"),
            avg("returns").alias("overall_mean"),
            F.min(struct(-col("returns"), "date"))["date"].alias("peak_date"),
        )
    )
    return run_stats_df.withColumn("peak_on_weekend", is_weekend("peak_date"))


def conformal_intervals(
    forecasts: DataFrame,
    actuals: DataFrame,
    *,
    coverage: float = 0.9,
    calibration_days: int = 50
) -> DataFrame:
    """Compute intervals for each run's later forecasts from its ``n`` calibration-period errors.

    This is split conformal prediction: the radius is the absolute error of rank
    ``ceil(coverage * (n + 1))``, and is null if there are too few errors to guarantee the coverage.
    """
    is_calibration = datediff("date", "trained_to") <= calibration_days
    abs_error = F.abs(col("actual") - col("returns"))
    rank_window = Window.partitionBy(*RUN_KEYS).orderBy(asc_nulls_last("error"))
    run_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    coverage_fraction = Fraction(str(coverage))
    quantile_rank = ceil(
        (col("n") + 1) * coverage_fraction.numerator / coverage_fraction.denominator
    )

    radius = col("radius")
    return (
        with_actuals(forecasts, actuals, "left")
        .withColumn("error", when(is_calibration, abs_error))
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "n": count("error").over(run_window),
            }
        )
        .withColumn(
            "radius",
            F.max(when(col("place") == quantile_rank, col("error"))).over(run_window),
        )
        .where(~is_calibration)
        .select(
            *RUN_KEYS,
            "date",
            "n",
            "returns",
            (col("returns") - radius).alias("lower_bound"),
            (col("returns") + radius).alias("upper_bound"),
            "actual",
            (abs_error <= radius).alias("covered"),
        )
    )
