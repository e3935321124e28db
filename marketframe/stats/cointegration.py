"""Cointegration tests to distinguish long-run price relationships from spurious correlation.

Uses the Engle-Granger (1987) test: regress one log price on the other, then test whether the
residuals are stationary.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketframe.functions.names import ticker_column_name
from marketframe.operators.kernels import Columns, apply_per_series, transposed
from marketframe.operators.matrix import packed
from marketframe.operators.peers import attach_peers
from marketframe.panel import STOCKS, Panel
from marketframe.stats.least_squares import TOLERANCE

# Asymptotic 5% critical value of the test for two series (MacKinnon, 2010).
ENGLE_GRANGER_CRITICAL = -3.34

# If no log-price residual exceeds this, the residuals are rounding error and the fit is exact.
_EXACT_FIT_TOLERANCE = 1e-11


class CointegrationFit(NamedTuple):
    """Coefficients of the cointegrating regression and the ADF statistic of its residuals."""

    intercept: float
    slope: float
    statistic: float


def index_cointegration(
    closes: DataFrame,
    peer_bars: DataFrame,
    indices: Sequence[str],
    *,
    min_days: int = 100,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Test each stock's log close for cointegration with each index over their ``n`` common days.

    Index closes are joined onto the stock's rows as columns, so each stock is shuffled once rather
    than once per index.
    """
    valid_df = panel.colocate(closes.select(*panel.key, "close").where("close > 0"))
    results_df = apply_per_series(
        attach_peers(valid_df, peer_bars, indices, ["close"], time=panel.time),
        partial(_test_index_cointegration, names=indices, min_days=min_days),
        ("close", packed([ticker_column_name("close", index) for index in indices])),
        "index_symbol STRING, n BIGINT, intercept DOUBLE, slope DOUBLE, statistic DOUBLE",
        panel,
    )
    return results_df.withColumn(
        "cointegrated", col("statistic") < ENGLE_GRANGER_CRITICAL
    )


def engle_granger(y: np.ndarray, x: np.ndarray) -> CointegrationFit:
    """Regress ``y`` on ``x``, then run an ADF test with one lagged difference on the residuals.

    All fields are NaN if either input is constant. The statistic is also NaN if either regression
    fits exactly.
    """
    if np.ptp(y) == 0 or np.ptp(x) == 0:
        return CointegrationFit(np.nan, np.nan, np.nan)
    y_mean, x_mean = y.mean(), x.mean()
    y, x = y - y_mean, x - x_mean
    slope = (x @ y) / (x @ x)
    return CointegrationFit(
        y_mean - slope * x_mean, slope, _adf_statistic(y - slope * x)
    )


def _test_index_cointegration(
    closes: np.ndarray, index_closes: np.ndarray, names: Sequence[str], min_days: int
) -> Columns:
    log_closes, rows = np.log(closes), []
    for name, index_close in zip(names, index_closes.T):
        valid = index_close > 0
        if valid.sum() >= min_days:
            rows.append(
                (
                    name,
                    valid.sum(),
                    *engle_granger(log_closes[valid], np.log(index_close[valid])),
                )
            )
    return transposed(rows, ("index_symbol", "n", *CointegrationFit._fields))


def _adf_statistic(residuals: np.ndarray) -> float:
    diffs = np.diff(residuals)
    level = residuals[1:-1]
    diff = diffs[1:]
    lagged_diff = diffs[:-1]
    if np.abs(level).max() <= _EXACT_FIT_TOLERANCE or not lagged_diff.any():
        return np.nan

    level_resid = _residualize(level, lagged_diff)
    if level_resid @ level_resid <= TOLERANCE * (level @ level):
        return np.nan
    errors = _residualize(_residualize(diff, lagged_diff), level_resid)
    if errors @ errors <= TOLERANCE * (diff @ diff):
        return np.nan
    variance = errors @ errors / (len(diff) - 2)
    return level_resid @ diff / np.sqrt(variance * (level_resid @ level_resid))


def _residualize(y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return the residuals from regressing ``y`` on ``x`` without an intercept."""
    return y - x * ((x @ y) / (x @ x))
