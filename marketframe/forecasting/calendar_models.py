"""Forecasting models that use only calendar features.

All models share one form: an intercept per day type and an optional common linear trend. The
least-squares fit needs only each day type's means and sums of squares, so two aggregations fit any
number of models to any number of series.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    weekday,
    when,
)

from marketframe.forecasting.horizon import (
    DEFAULT_HORIZON,
    explode_future_days,
    prediction_interval_columns,
)
from marketframe.functions.numeric import Z_95
from marketframe.operators.calendars import flag_holidays
from marketframe.panel import STOCKS, Panel
from marketframe.universe import HOME_COUNTRY

# Effects included in each model.
CALENDAR_MODELS = {
    "mean": (),
    "trend": ("trend",),
    "weekday": ("weekday",),
    "seasonal": ("trend", "weekday", "holiday"),
}

# Day type codes in addition to the days of the week (0 to 6).
_HOLIDAY, _ANY_DAY = 7, 8


def fit_calendar_models(
    history_df: DataFrame, value: str, *, panel: Panel = STOCKS
) -> DataFrame:
    """Fit the model named in the ``model`` column to each series; also requires ``is_holiday``.

    Returns one row per series and model, with the non-null count ``n``, the ``last_day`` across all
    rows, and the ``calendar`` struct of fitted parameters used by ``calendar_prediction``.
    """
    epoch_day = when(isnotnull(value), unix_date(panel.time))
    day_type_stats_df = history_df.groupBy(
        *panel.by, "model", _day_type(panel.time).alias("type")
    ).agg(
        F.max(panel.time).alias("last_day"),
        count(value).alias("n"),
        avg(epoch_day).alias("day"),
        avg(value).alias("level"),
        regr_sxx(value, epoch_day).alias("xx"),
        regr_sxy(value, epoch_day).alias("xy"),
        regr_syy(value, epoch_day).alias("yy"),
    )
    has_trend = _has_effect("trend")
    slope = coalesce(when(has_trend, try_divide(F.sum("xy"), F.sum("xx"))), lit(0.0))
    residual_sum_squares = greatest(F.sum("yy") - slope * F.sum("xy"), lit(0.0))
    dof = F.sum("n") - count("level") - has_trend.cast("int")
    day_type_entry = when(col("n") > 0, struct("type", struct("day", "level")))
    model = struct(
        slope.alias("slope"),
        struct(*(_weighted_mean(name).alias(name) for name in ("day", "level"))).alias(
            "centre"
        ),
        map_from_entries(collect_list(day_type_entry)).alias("types"),
        sqrt(try_divide(residual_sum_squares, dof)).alias("spread"),
    )
    return day_type_stats_df.groupBy(*panel.by, "model").agg(
        F.sum("n").alias("n"),
        F.max("last_day").alias("last_day"),
        model.alias("calendar"),
    )


def calendar_prediction(time: str = "date") -> Column:
    """Return the ``calendar`` model's prediction. Unseen day types use the overall means."""
    centroid = coalesce(
        try_element_at("calendar.types", _day_type(time)), "calendar.centre"
    )
    return centroid["level"] + col("calendar.slope") * (
        unix_date(time) - centroid["day"]
    )


def seasonal_forecast(
    df: DataFrame,
    holidays: DataFrame,
    value: str = "returns",
    *,
    horizon: int = DEFAULT_HORIZON,
    z: float = Z_95,
    weekends: bool = False,
    country: str = HOME_COUNTRY,
    min_values: int = 30,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Forecast ``value`` after each series' last row using trend, weekday and holiday effects.

    Weekends are skipped by default because markets are closed.
    """
    with_model_df = df.withColumn("model", lit("seasonal"))
    history_df = flag_holidays(with_model_df, holidays, country, panel.time)
    models_df = fit_calendar_models(history_df, value, panel=panel).where(
        col("n") >= min_values
    )
    future_df = explode_future_days(
        models_df, "last_day", horizon, weekends=weekends, time=panel.time
    )
    forecast_cols = prediction_interval_columns(
        value, calendar_prediction(panel.time), col("calendar.spread"), z
    )
    return flag_holidays(future_df, holidays, country, panel.time).select(
        *panel.key, "step", *forecast_cols
    )


def _weighted_mean(name: str) -> Column:
    return expr(f"try_divide(sum(n * {name}), sum(n))")


def _has_effect(effect: str) -> Column:
    return col("model").isin(
        [name for name, effects in CALENDAR_MODELS.items() if effect in effects]
    )


def _day_type(time: str) -> Column:
    return (
        when(_has_effect("holiday") & col("is_holiday"), _HOLIDAY)
        .when(_has_effect("weekday"), weekday(time))
        .otherwise(_ANY_DAY)
    )
