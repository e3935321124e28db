"""Select a forecasting model for each series by its error on a trailing holdout set.

Fitted models are stored as DataFrame rows, so they can be joined, saved and loaded like any data.
``history`` must have non-null values, plus ``is_holiday`` if any candidate has holiday effects.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    row_number,
)

from marketframe.forecasting.arima import arma_prediction, arma_std_error, fit_arma
from marketframe.forecasting.calendar_models import (
    CALENDAR_MODELS,
    calendar_prediction,
    fit_calendar_models,
)
from marketframe.forecasting.horizon import (
    DEFAULT_HORIZON,
    explode_future_days,
    prediction_interval_columns,
)
from marketframe.functions.aggregates import error_metrics
from marketframe.operators.calendars import flag_holidays
from marketframe.panel import STOCKS, Panel
from marketframe.universe import HOME_COUNTRY

ARIMA = "arima"
CANDIDATE_MODELS = (*CALENDAR_MODELS, ARIMA)


def mark_holdout(
    history: DataFrame,
    *,
    holdout_divisor: int = 5,
    min_values: int = 30,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Flag the last ``1 / holdout_divisor`` of each series as ``in_holdout``; drop short series."""
    length = col("_length")
    return (
        history.withColumns({"_position": panel.position(), "_length": panel.length()})
        .where(length >= min_values)
        .withColumn(
            "in_holdout", col("_position") > length - floor(length / holdout_divisor)
        )
        .drop("_position", "_length")
    )


def score_candidates(
    history: DataFrame,
    candidates: Sequence[str],
    value: str = "returns",
    *,
    metric: str = "smape",
    panel: Panel = STOCKS,
) -> DataFrame:
    """Fit each candidate on the training rows and evaluate it on the holdout rows.

    Returns one row per series and ``model``. ``is_best`` flags the lowest ``metric``, rounded to
    nine decimal places; ties go to the candidate listed first.
    """
    unknown = set(candidates) - set(CANDIDATE_MODELS)
    if unknown:
        raise ValueError(
            f"unknown candidates {sorted(unknown)}; choose from {CANDIDATE_MODELS}"
        )
    if not any("holiday" in CALENDAR_MODELS.get(name, ()) for name in candidates):
        history = history.withColumn("is_holiday", lit(False))

    model_names = lit(list(candidates))
    train_df = history.where("NOT in_holdout").withColumn("model", explode(model_names))
    models = fit_models(train_df, candidates, value, panel=panel)
    prediction, _ = _prediction_and_std_error(models, panel.time)
    scores = (
        history.where("in_holdout")
        .join(models.hint("merge"), list(panel.by))
        .withColumn("_prediction", prediction)
        .groupBy(*panel.by, "model")
        .agg(count("*").alias("n"), *error_metrics("_prediction", value))
    )
    rank_window = Window.partitionBy(*panel.by).orderBy(
        F.round(metric, 9).asc_nulls_last(), array_position(model_names, col("model"))
    )
    return scores.withColumn("is_best", row_number().over(rank_window) == 1)


def fit_models(
    history: DataFrame,
    candidates: Sequence[str],
    value: str = "returns",
    *,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Fit each series with the model in its ``model`` column, which must be in ``candidates``."""
    is_arima = col("model") == ARIMA
    models = fit_calendar_models(history.where(~is_arima), value, panel=panel).drop(
        "n", "last_day"
    )
    if ARIMA not in candidates:
        return models
    arma = fit_arma(history.where(is_arima), value, panel=panel).withColumn(
        "model", lit(ARIMA)
    )
    return models.unionByName(arma, allowMissingColumns=True)


def forecast(
    models: DataFrame,
    holidays: DataFrame,
    value: str = "returns",
    *,
    horizon: int = DEFAULT_HORIZON,
    country: str = HOME_COUNTRY,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Forecast ``horizon`` calendar days past ``trained_to``, with 95% prediction intervals."""
    future_df = explode_future_days(
        models, "trained_to", horizon, weekends=True, time=panel.time
    )
    predicted = predict(future_df, holidays, value, country=country, time=panel.time)
    return predicted.select(
        *panel.key, "step", "model", value, f"{value}_lower", f"{value}_upper"
    )


def predict(
    rows: DataFrame,
    holidays: DataFrame,
    value: str = "returns",
    *,
    country: str = HOME_COUNTRY,
    time: str = "date",
) -> DataFrame:
    """Add the predicted ``value`` and its 95% interval to dated rows joined to fitted models."""
    interval_cols = prediction_interval_columns(
        value, *_prediction_and_std_error(rows, time)
    )
    return flag_holidays(rows, holidays, country, time).select(
        *rows.columns, *interval_cols
    )


def _prediction_and_std_error(models: DataFrame, time: str) -> tuple[Column, Column]:
    """Return the prediction and standard error expressions for rows joined to ``models``."""
    prediction = calendar_prediction(time)
    std_err = col("calendar.spread")
    if "arma" not in models.columns:
        return prediction, std_err
    return coalesce(prediction, arma_prediction(time)), coalesce(
        std_err, arma_std_error(time)
    )
