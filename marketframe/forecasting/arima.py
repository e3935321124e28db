"""ARIMA models, fitted to each series by conditional least squares.

After differencing ``d`` times, each value is modeled as ``drift``, plus ``ar`` times the last ``p``
values, plus ``ma`` times the last ``q`` innovations, plus a new innovation. Residuals are computed
recursively, so fitting is sequential within a series; Spark parallelizes across series.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, posexplode, sqrt

from marketframe.forecasting.horizon import DEFAULT_HORIZON
from marketframe.functions.dates import add_weekdays, business_day_index
from marketframe.functions.numeric import finite_or_null
from marketframe.operators.kernels import Columns, apply_per_series
from marketframe.operators.resample import resample_to_weekdays, weekday_series
from marketframe.panel import STOCKS, Panel

_MAX_ITERATIONS = 20

# Stop iterating once a step improves the log-likelihood by less than this.
_CONVERGENCE_TOLERANCE = 0.01

# Keep roots strictly inside the unit circle so that the model is stationary and invertible.
_MAX_ROOT_MODULUS = 0.99

_FIT_SCHEMA = """
    last_day DATE, drift DOUBLE, ar ARRAY<DOUBLE>, ma ARRAY<DOUBLE>, shock_std DOUBLE,
    path ARRAY<DOUBLE>
"""


class ArimaOrder(NamedTuple):
    """The autoregressive (``p``), differencing (``d``) and moving-average (``q``) orders."""

    p: int = 1
    d: int = 1
    q: int = 1


DEFAULT_ORDER = ArimaOrder()


def fit_arima(
    resampled_df: DataFrame,
    value: str,
    order: ArimaOrder = DEFAULT_ORDER,
    *,
    horizon: int = DEFAULT_HORIZON,
    min_values: int = 60,
    stationary: bool = False,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Return one row per regularly spaced series, with fitted parameters and a forecast ``path``.

    Missing values are imputed with the series mean. An outlier at the very end of a series can make
    the best fit explosive; set ``stationary`` to reject such fits.
    """
    kernel = partial(
        _fit_series,
        order=order,
        horizon=horizon,
        min_values=min_values,
        stationary=stationary,
    )
    return apply_per_series(
        resampled_df, kernel, (panel.time, value), _FIT_SCHEMA, panel
    )


def arima_forecast(
    df: DataFrame,
    value: str = "close",
    order: ArimaOrder = DEFAULT_ORDER,
    *,
    horizon: int = DEFAULT_HORIZON,
    min_values: int = 60,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Resample each series to weekdays and return a ``forecast`` for the next weekdays."""
    resampled_df = weekday_series(df, value, panel=panel)
    models_df = fit_arima(
        resampled_df, value, order, horizon=horizon, min_values=min_values, panel=panel
    )
    step = col("index") + 1
    return models_df.select("*", posexplode("path").alias("index", "forecast")).select(
        *panel.by,
        add_weekdays("last_day", step).alias(panel.time),
        step.alias("step"),
        finite_or_null("forecast").alias("forecast"),
        "drift",
        "ar",
        "ma",
    )


def fit_arma(
    history_df: DataFrame, value: str, *, min_values: int = 20, panel: Panel = STOCKS
) -> DataFrame:
    """Fit a stationary ARIMA(1, 0, 1), the usual choice for returns, as the struct column ``arma``.

    Each series is resampled to weekdays first.
    """
    resampled_df = resample_to_weekdays(
        history_df.select(*panel.key, value), panel=panel
    )
    order = ArimaOrder(1, 0, 1)
    models_df = fit_arima(
        resampled_df,
        value,
        order,
        horizon=1,
        min_values=min_values,
        stationary=True,
        panel=panel,
    )
    model_expr = """
        struct(last_day, path[0] AS next_value, drift / (1 - ar[0]) AS mean,
               ar[0] AS phi, ma[0] AS theta, shock_std) AS arma
    """
    return models_df.selectExpr(*panel.by, model_expr)


def arma_prediction(time: str = "date") -> Column:
    """Return the ``arma`` model's prediction, which decays from its 1-step forecast to its mean."""
    mean = col("arma.mean")
    return mean + _decay_factor(time) * (col("arma.next_value") - mean)


def arma_std_error(time: str = "date") -> Column:
    """Return the standard error of ``arma_prediction``, which grows with the forecast horizon."""
    phi = col("arma.phi")
    theta = col("arma.theta")
    psi_sum_squares = (phi + theta) ** 2 * (1 - _decay_factor(time) ** 2) / (1 - phi**2)
    return col("arma.shock_std") * sqrt(1 + psi_sum_squares)


def _decay_factor(time: str) -> Column:
    steps = business_day_index(time) - business_day_index("arma.last_day")
    return F.pow("arma.phi", greatest(steps - 1, lit(0)))


def _fit_series(
    days: np.ndarray,
    values: np.ndarray,
    order: ArimaOrder,
    horizon: int,
    min_values: int,
    stationary: bool,
) -> Columns:
    is_observed = ~np.isnan(values)
    dof = is_observed.sum() - order.d - 2 * order.p - order.q - 1
    if is_observed.sum() < min_values or dof < 1:
        return dict.fromkeys(("last_day", "drift", "ar", "ma", "shock_std", "path"), [])

    # Scaling by a power of two is lossless and keeps differences and squares from overflowing.
    scale = np.ldexp(0.5, np.frexp(np.abs(values[is_observed]).max())[1])
    values = np.where(is_observed, values / scale, np.mean(values[is_observed] / scale))
    differenced = np.diff(values, order.d)
    drift, ar, ma, residuals = _estimate_arma_params(
        differenced, order.p, order.q, stationary
    )
    forecast = _forecast_steps(differenced, residuals, drift, ar, ma, horizon)
    for diff_order in reversed(range(order.d)):
        forecast = np.diff(values, diff_order)[-1] + np.cumsum(forecast)
    return {
        "last_day": days[-1:],
        "drift": [drift * scale],
        "ar": [ar],
        "ma": [ma],
        "shock_std": [np.sqrt(residuals @ residuals / dof) * scale],
        "path": [forecast * scale],
    }


def _estimate_arma_params(
    series: np.ndarray, p: int, q: int, stationary: bool
) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Return the estimated drift, AR coefficients, MA coefficients and residuals.

    Starts from the least-squares AR fit and takes damped Gauss-Newton steps, accepting only those
    that reduce the residual sum of squares. The result is therefore never worse than the AR fit,
    unless that fit is explosive and ``stationary`` forces a white-noise starting point instead.
    """
    mean = series.mean()
    scale = np.abs(series).max() or 1.0
    scaled = (series - mean) / scale
    target = scaled[p:]
    design = np.vstack([np.ones(len(target)), _lag_matrix(scaled, p)[:, p:]])

    def compute_residuals(params: np.ndarray) -> np.ndarray:
        return _invert_ma_filter(target - params[: p + 1] @ design, params[p + 1 :])

    best_params = np.append(
        np.linalg.lstsq(design.T, target, rcond=1e-9)[0], np.zeros(q)
    )
    if stationary and not _has_stable_roots(-best_params[1 : p + 1]):
        best_params = np.zeros(len(best_params))
    residuals = compute_residuals(best_params)
    damping = 1e-3
    for _ in range(_MAX_ITERATIONS if q and np.abs(residuals).max() > 1e-9 else 0):
        jacobian = _invert_ma_filter(
            np.vstack([design, _lag_matrix(residuals, q)]), best_params[p + 1 :]
        )
        hessian = jacobian @ jacobian.T * (1 + damping * np.eye(len(best_params)))
        candidate = (
            best_params + np.linalg.lstsq(hessian, jacobian @ residuals, rcond=None)[0]
        )
        is_stable = _has_stable_roots(-candidate[1 : p + 1]) and _has_stable_roots(
            candidate[p + 1 :]
        )
        candidate_residuals = compute_residuals(candidate) if is_stable else residuals
        improvement = 1 - (candidate_residuals @ candidate_residuals) / (
            residuals @ residuals
        )
        if improvement <= 0:
            damping *= 10
            continue
        best_params = candidate
        residuals = candidate_residuals
        damping = damping / 10
        if improvement * len(residuals) / 2 < _CONVERGENCE_TOLERANCE:
            break

    ar = best_params[1 : p + 1]
    ma = best_params[p + 1 :]
    return best_params[0] * scale + mean * (1 - ar.sum()), ar, ma, residuals * scale


def _lag_matrix(series: np.ndarray, max_lag: int) -> np.ndarray:
    """Return lags 1 to ``max_lag`` of the series as rows, left-padded with zeros."""
    lagged = np.zeros((max_lag, len(series)))
    for lag in range(1, max_lag + 1):
        lagged[lag - 1, lag:] = series[:-lag]
    return lagged


def _has_stable_roots(coefficients: np.ndarray) -> bool:
    roots = np.roots([1, *coefficients]) if len(coefficients) > 1 else -coefficients
    return all(abs(root) < _MAX_ROOT_MODULUS for root in roots)


def _invert_ma_filter(series: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Solve ``series[t] = e[t] + ma[0] * e[t-1] + ...`` for ``e``, along the last axis.

    Uses cyclic reduction: applying the same filter with alternating signs to both sides cancels all
    odd lags, which doubles the stride between the remaining ones. This takes log(n) vectorized
    steps instead of a Python loop over n values.
    """
    weights, stride = np.append(1.0, ma), 1
    signs = (-1.0) ** np.arange(len(weights))
    while stride < series.shape[-1] and np.abs(weights[1:]).sum() > 1e-18:
        alternating_weights = weights * signs
        previous = series
        series = series.copy()
        for lag in range(1, len(weights)):
            series[..., lag * stride :] += (
                alternating_weights[lag] * previous[..., : -lag * stride]
            )
        weights = np.convolve(weights, alternating_weights)[::2]
        stride = stride * 2
    return series


def _forecast_steps(
    series: np.ndarray,
    residuals: np.ndarray,
    drift: float,
    ar: np.ndarray,
    ma: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Forecast the next ``steps`` values, assuming future innovations are zero."""
    offsets = np.full(steps + len(ma), drift)
    for step in range(len(ma)):
        offsets[step] += ma[step:] @ residuals[::-1][: len(ma) - step]
    values = series[len(series) - len(ar) :].tolist()
    weights = ar.tolist()
    for offset in offsets[:steps].tolist():
        values.append(
            offset + sum(w * lagged for w, lagged in zip(weights, reversed(values)))
        )
    return np.array(values[len(ar) :])
