"""An additive forecaster with a piecewise linear trend, weekly and yearly seasonality and holidays.

The model follows Taylor and Letham (2018), with normal priors so that it has a closed-form fit.
Each effect's prior is estimated per series by evidence maximization (MacKay, 1992): effects that
the data does not support shrink to zero instead of extrapolating noise. Every effect is therefore
enabled for every series, however short, and values are fitted untransformed.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    date_add,
    expr,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    unix_date,
)

from marketframe.forecasting.horizon import DEFAULT_HORIZON, prediction_interval_columns
from marketframe.functions.aggregates import error_metrics
from marketframe.functions.numeric import Z_95, finite_or_null
from marketframe.operators.kernels import Columns, apply_per_series, to_record_batch
from marketframe.panel import STOCKS, Panel
from marketframe.universe import HOME_COUNTRY

FORECAST_COMPONENTS = ("trend", "weekly", "yearly", "holiday")

_DAYS_PER_YEAR = 365.25
_PRIOR_UPDATES = 12
_MAX_PENALTY = 1e9
# An effect is retained only if its squared z-score exceeds this (5% significance level).
_SIGNIFICANCE_THRESHOLD = Z_95**2

_MODEL_SCHEMA = """STRUCT<
    origin: INT, bends: ARRAY<DOUBLE>, weekdays: ARRAY<INT>, waves: INT, unit: DOUBLE, mean: DOUBLE,
    centre: ARRAY<DOUBLE>, weights: ARRAY<DOUBLE>, covariance: ARRAY<DOUBLE>, noise: DOUBLE,
    bending: DOUBLE>"""
_OUTPUT_FIELDS = ("spread", *FORECAST_COMPONENTS)


@dataclass(frozen=True)
class TrendSettings:
    """Hyperparameters that control model flexibility.

    ``bends`` is the number of changepoints, spaced evenly over the first ``bending_share`` of the
    observations. ``yearly_waves`` is the Fourier order of the yearly seasonality. ``flexibility``
    caps the prior scale of the trend's slopes, in noise standard deviations per year.
    """

    bends: int = 20
    bending_share: float = 0.8
    yearly_waves: int = 5
    flexibility: float = 1.0


TREND_PARAM_GRID = (
    TrendSettings(bends=4, yearly_waves=2, flexibility=0.1),
    TrendSettings(),
    TrendSettings(bends=24, bending_share=0.9, yearly_waves=10, flexibility=10.0),
    TrendSettings(bends=16, yearly_waves=3, flexibility=100.0),
)


class TrendModel(NamedTuple):
    """A model of one series, with time in years since day ``origin`` and values in ``unit``s."""

    origin: int
    bends: np.ndarray
    weekdays: np.ndarray
    waves: int
    unit: float = 1.0
    mean: float = 0.0
    centre: np.ndarray | None = None
    weights: np.ndarray | None = None
    covariance: np.ndarray | None = None
    noise: float | None = None
    bending: float = 0.0

    @classmethod
    def fit(
        cls,
        days: np.ndarray,
        values: np.ndarray,
        holidays: np.ndarray,
        settings: TrendSettings,
    ) -> "TrendModel":
        """Fit one or more observations. With only one, the noise variance is left as ``None``."""
        years = (days - days[-1]) / _DAYS_PER_YEAR
        changepoints = np.quantile(
            years, np.linspace(0, settings.bending_share, settings.bends + 1)[1:]
        )
        unfitted_model = cls(
            days[-1], changepoints, np.unique(days % 7), settings.yearly_waves
        )
        design, effects = unfitted_model._design(days, holidays)
        scale = np.abs(values).max() or 1.0
        mean = np.mean(values / scale)
        feature_means = design.mean(axis=0)
        min_penalties = np.where(
            np.isin(effects, ("slope", "bends")), settings.flexibility**-2, 1.0
        )
        weights, covariance, noise_var = _fit_grouped_ridge(
            design - feature_means, values / scale - mean, effects, min_penalties
        )
        changepoint_range_years = settings.bending_share * -years[0] or np.inf
        # Shrink the intercept like any other effect; for a single weight this has a closed form.
        shrinkage_threshold = _SIGNIFICANCE_THRESHOLD * noise_var / len(values)
        return unfitted_model._replace(
            unit=scale,
            mean=(
                mean - shrinkage_threshold / mean
                if mean**2 > shrinkage_threshold
                else 0.0
            ),
            centre=feature_means,
            weights=weights,
            covariance=covariance.ravel(),
            noise=noise_var if len(values) > 1 else None,
            bending=np.sum(weights[effects == "bends"] ** 2) / changepoint_range_years,
        )

    def predict(self, days: np.ndarray, holidays: np.ndarray) -> dict[str, np.ndarray]:
        """Return the ``FORECAST_COMPONENTS`` and standard error (``spread``) for future days."""
        design, effects = self._design(days, holidays)
        design -= self.centre
        design[np.ix_(~np.isin(days % 7, self.weekdays), effects == "weekly")] = 0
        outputs = {
            name: design @ (self.weights * (effects == name))
            for name in FORECAST_COMPONENTS[1:]
        }
        outputs["trend"] = self.mean + design @ (
            self.weights * np.isin(effects, ("slope", "bends"))
        )

        covariance = np.reshape(self.covariance, (len(effects), -1))
        # Future changepoints make the slope a random walk, so trend variance grows with time cubed.
        trend_var = self.bending * ((days - self.origin) / _DAYS_PER_YEAR) ** 3 / 3
        noise_var = np.nan if self.noise is None else self.noise
        outputs["spread"] = np.sqrt(
            noise_var + np.sum(design @ covariance * design, axis=1) + trend_var
        )
        return {name: output * self.unit for name, output in outputs.items()}

    def _design(
        self, days: np.ndarray, holidays: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the design matrix for ``days`` and the effect name of each column."""
        years = (days[:, None] - self.origin) / _DAYS_PER_YEAR
        angles = 2 * np.pi * years * np.arange(1, self.waves + 1)
        blocks = {
            "slope": years,
            "bends": np.maximum(years - self.bends, 0),
            "weekly": days[:, None] % 7 == self.weekdays,
            "yearly": np.hstack([np.sin(angles), np.cos(angles)]),
            "holiday": np.isin(days, holidays)[:, None],
        }
        effects = np.repeat(list(blocks), [block.shape[1] for block in blocks.values()])
        return np.hstack(list(blocks.values())), effects


class TrendForecaster:
    """Fits, compares and applies changepoint models using one country's holiday calendar."""

    def __init__(
        self,
        holidays: DataFrame,
        value: str = "returns",
        *,
        country: str = HOME_COUNTRY,
        panel: Panel = STOCKS,
    ) -> None:
        holiday_days_df = (
            holidays.where(col("country") == country)
            .select(unix_date("date"))
            .distinct()
        )
        self._holidays = holiday_days_df.toArrow().column(0).to_numpy()
        self._value = value
        self._panel = panel

    def fit(self, df: DataFrame, trials: Sequence[TrendSettings]) -> DataFrame:
        """Fit each series with the settings given by its ``trial``, a 1-based index of ``trials``.

        Returns the ``trial``, the last row's date as ``trained_to``, and the ``model``, which is
        null if all of the series' values are missing.
        """
        holidays = self._holidays

        def fit_series(
            days: np.ndarray, values: np.ndarray, trial: np.ndarray
        ) -> Columns:
            is_observed, model = ~np.isnan(values), None
            if is_observed.any():
                model = TrendModel.fit(
                    days[is_observed],
                    values[is_observed],
                    holidays,
                    trials[trial[0] - 1],
                )
            return {"trial": trial[:1], "trained_to": days[-1:], "model": [model]}

        input_cols = unix_date(self._panel.time), self._value, "trial"
        schema = f"trial INT, trained_to DATE, model {_MODEL_SCHEMA}"
        return apply_per_series(df, fit_series, input_cols, schema, self._panel)

    def forecast(
        self, models: DataFrame, horizon: int = DEFAULT_HORIZON, z: float = Z_95
    ) -> DataFrame:
        """Forecast the next ``horizon`` calendar days from the output of ``fit``.

        Includes the ``FORECAST_COMPONENTS`` and prediction intervals, which account for noise,
        parameter uncertainty and future changepoints at the historical rate. Days of the week that
        are absent from the history get no weekly effect, which avoids spurious weekend peaks.
        """
        holidays = self._holidays

        @arrow_udf(", ".join(f"{name} ARRAY<DOUBLE>" for name in _OUTPUT_FIELDS))
        def predict(last_days: pa.Array, fitted_models: pa.Array) -> pa.Array:
            return _forecast_paths(last_days, fitted_models, holidays, horizon)

        step = col("index") + 1
        component_cols = [
            finite_or_null(f"day.{name}").alias(name) for name in FORECAST_COMPONENTS
        ]
        prediction = finite_or_null(
            expr(" + ".join(f"day.{name}" for name in FORECAST_COMPONENTS))
        )
        return (
            models.withColumn("path", predict(unix_date("trained_to"), "model"))
            .select(*self._panel.by, "trained_to", "path.*")
            .select("*", posexplode(arrays_zip(*_OUTPUT_FIELDS)).alias("index", "day"))
            .select(
                *self._panel.by,
                date_add("trained_to", step).alias(self._panel.time),
                step.alias("step"),
                *prediction_interval_columns(
                    self._value, prediction, finite_or_null("day.spread"), z
                ),
                *component_cols,
            )
        )

    def compare(
        self, history_df: DataFrame, trials: Sequence[TrendSettings]
    ) -> DataFrame:
        """Fit each trial on the training rows and evaluate it on the rows flagged ``in_holdout``.

        Returns one row per series, ``trial`` and holdout day, with the trial's ``settings`` and
        error metrics. ``is_best`` flags the lowest SMAPE, rounded to nine decimals, with ties going
        to the first trial.
        """
        holidays = self._holidays
        series_keys = self._panel.by
        time = self._panel.time

        def run_trials(
            days: np.ndarray, values: np.ndarray, in_holdout: np.ndarray
        ) -> Columns:
            models = (
                TrendModel.fit(days[~in_holdout], values[~in_holdout], holidays, params)
                for params in trials
            )
            forecasts = (model.predict(days[in_holdout], holidays) for model in models)
            return {
                "trial": np.repeat(np.arange(1, len(trials) + 1), in_holdout.sum()),
                time: np.tile(days[in_holdout], len(trials)),
                "actual": np.tile(values[in_holdout], len(trials)),
                "predictions": np.concatenate(
                    [
                        sum(map(forecast.get, FORECAST_COMPONENTS))
                        for forecast in forecasts
                    ]
                ),
            }

        input_cols = unix_date(time), self._value, "in_holdout"
        schema = f"trial INT, {time} DATE, actual DOUBLE, predictions DOUBLE"
        holdout_rows = collect_list(struct(time, "actual", "predictions")).alias("days")
        rank_window = Window.partitionBy(*series_keys).orderBy(
            F.round("smape", 9), "trial"
        )
        settings_json = lit([json.dumps(asdict(params)) for params in trials])[
            col("trial") - 1
        ]
        return (
            apply_per_series(history_df, run_trials, input_cols, schema, self._panel)
            .groupBy(*series_keys, "trial")
            .agg(holdout_rows, *error_metrics("predictions", "actual"))
            .withColumns(
                {
                    "settings": settings_json,
                    "is_best": row_number().over(rank_window) == 1,
                }
            )
            .select("*", inline("days"))
            .select(
                *(*series_keys, "trial", time, "settings", "actual", "predictions"),
                *("smape", "mae", "rmse", "is_best"),
            )
        )


def changepoint_forecast(
    df: DataFrame,
    holidays: DataFrame,
    value: str = "returns",
    settings: TrendSettings = TrendSettings(),
    *,
    horizon: int = DEFAULT_HORIZON,
    country: str = HOME_COUNTRY,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Forecast ``value`` for the calendar days after the last row of every series.

    A series with one observation gets null interval bounds; one with none gets null forecasts.
    """
    forecaster = TrendForecaster(holidays, value, country=country, panel=panel)
    models = forecaster.fit(df.withColumn("trial", lit(1)), [settings])
    return forecaster.forecast(models, horizon)


def _forecast_paths(
    last_days: pa.Array, fitted_models: pa.Array, holidays: np.ndarray, horizon: int
) -> pa.Array:
    """Forecast a batch of models, deserializing one at a time as each holds thousands of values."""
    forecasts = np.full((len(_OUTPUT_FIELDS), len(fitted_models), horizon), np.nan)
    for row, (last_day, model) in enumerate(zip(last_days.to_pylist(), fitted_models)):
        if model.is_valid:
            forecast = TrendModel(**model.as_py()).predict(
                last_day + np.arange(1, horizon + 1), holidays
            )
            forecasts[:, row] = [forecast[name] for name in _OUTPUT_FIELDS]
    schema = pa.schema(dict.fromkeys(_OUTPUT_FIELDS, pa.list_(pa.float64())))
    return to_record_batch(
        dict(zip(_OUTPUT_FIELDS, map(list, forecasts))), schema
    ).to_struct_array()


def _fit_grouped_ridge(
    design: np.ndarray,
    target: np.ndarray,
    effects: np.ndarray,
    min_penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit a ridge regression with per-effect penalties; return weights, covariance, noise variance."""
    _, group_ids = np.unique(effects, return_inverse=True)
    xtx, xty = design.T @ design, design.T @ target
    penalties = 10 * min_penalties
    for _ in range(_PRIOR_UPDATES):
        inverse = np.linalg.inv(xtx + np.diag(penalties))
        weights = inverse @ xty
        effective_dof = 1 - penalties * np.diag(inverse)
        residuals = target - design @ weights
        noise_var = (
            residuals @ residuals / max(len(target) - 1 - effective_dof.sum(), 1)
        )
        squared_norms = np.bincount(group_ids, weights**2) + np.finfo(float).tiny
        with np.errstate(over="ignore"):
            group_penalties = (
                _SIGNIFICANCE_THRESHOLD
                * noise_var
                * np.bincount(group_ids, effective_dof)
                / squared_norms
            )
        penalties = np.clip(group_penalties[group_ids], min_penalties, _MAX_PENALTY)
    # Constant regressors, such as holidays with no trading, are uninformative: zero their covariance.
    has_variance = np.diag(xtx) > 0
    return (
        weights,
        noise_var * inverse * np.outer(has_variance, has_variance),
        noise_var,
    )
