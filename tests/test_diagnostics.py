"""Tests for time-series diagnostics, using NumPy reference implementations and synthetic series."""

from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from marketframe.plans import diagnostics
from marketframe.sources.frames import create_local_df
from marketframe.stats.autocorrelation import autoregression
from marketframe.stats.cointegration import ENGLE_GRANGER_CRITICAL, engle_granger
from marketframe.stats.decomposition import seasonal_decompose
from marketframe.stats.least_squares import least_squares
from marketframe.stats.stationarity import adf_test, difference_until_stationary
from tests.support import (
    assert_same_rows,
    least_squares_fit,
    make_series_df,
    collect_column,
)


def is_below(statistic, critical_value):
    return None if np.isnan(statistic) else bool(statistic < critical_value)


def dickey_fuller_statistic(levels):
    diffs = sliding_window_view(np.diff(levels), 6)
    regressors = [np.ones(len(diffs)), levels[5:-1], *diffs[:, :5].T]
    return least_squares_fit(regressors, diffs[:, 5])[1][1]


def fit_engle_granger(y, x):
    if np.ptp(y) == 0 or np.ptp(x) == 0:
        return np.nan, np.nan, np.nan
    intercept, slope = least_squares_fit([np.ones(len(x)), x], y)[0]
    residuals = y - intercept - slope * x
    diffs = np.diff(residuals)
    return (
        intercept,
        slope,
        least_squares_fit([residuals[1:-1], diffs[:-1]], diffs[1:])[1][0],
    )


def pivot_log_closes(bars):
    return np.log(
        bars[bars.close > 0].pivot(index="date", columns="symbol", values="close")
    )


def align_series(a, b):
    a, b = a.dropna().align(b.dropna(), join="inner")
    return a.to_numpy(), b.to_numpy()


def test_adf_test(spark, data):
    expected = []
    for measure, column in (("close", "close"), ("returns", "r")):
        for symbol, _, values in data.series("stock_returns", column):
            if len(values) >= 50:
                n = len(values) - 6
                statistic = dickey_fuller_statistic(values)
                expected.append(
                    (symbol, measure, n, statistic, is_below(statistic, -2.86))
                )
    assert_same_rows(diagnostics.adf_test(spark, data.path), expected)


def test_difference_until_stationary(spark, data):
    expected = []
    for symbol, days, closes in data.series("bars", "close"):
        if len(closes) >= 50:
            stationary_orders = [
                order
                for order in range(3)
                if dickey_fuller_statistic(np.diff(closes, order)) < -2.86
            ]
            order = min(stationary_orders, default=2)
            rows = zip(days[order:], np.diff(closes, order))
            expected += [
                (symbol, day, order, bool(stationary_orders), value)
                for day, value in rows
            ]
    assert_same_rows(
        diagnostics.difference_until_stationary(spark, data.path), expected
    )


def test_ar_coefficients(spark, data):
    expected = []
    for symbol, rows in data.frame("stock_returns").groupby("symbol"):
        lagged = rows.r.shift(range(6)).dropna().to_numpy()
        if len(lagged) >= 30:
            fit = least_squares_fit(
                [np.ones(len(lagged)), *lagged[:, 1:].T], lagged[:, 0]
            )
            expected.append((symbol, len(lagged), *fit[0], fit[2]))
    assert_same_rows(diagnostics.ar_coefficients(spark, data.path), expected)


def test_partial_autocorrelation(spark, data):
    expected = []
    for symbol, _, returns in data.series("stock_returns", "r"):
        if len(returns) < 50 or np.ptp(returns) == 0:
            continue
        centred = returns - returns.mean()
        band = 1.96 / np.sqrt(len(returns))
        acf = np.correlate(centred, centred, "full")[len(returns) - 1 :] / (
            centred @ centred
        )
        for lag in range(1, 21):
            toeplitz_indices = np.abs(np.subtract.outer(range(lag), range(lag)))
            pacf = np.linalg.solve(acf[toeplitz_indices], acf[1 : lag + 1])[-1]
            expected.append((symbol, lag, len(returns), pacf, band, abs(pacf) > band))
    assert_same_rows(diagnostics.partial_autocorrelation(spark, data.path), expected)


def test_index_cointegration(spark, data):
    indices = pivot_log_closes(data.frame("peer_returns")).filter(like="^IDX")
    expected = []
    for symbol, stock in pivot_log_closes(data.frame("bars")).items():
        for index_symbol, index in indices.items():
            y, x = align_series(stock, index)
            if len(y) >= 100:
                fit = fit_engle_granger(y, x)
                expected.append(
                    (symbol, index_symbol, len(y), *fit, is_below(fit[2], -3.34))
                )
    assert_same_rows(diagnostics.index_cointegration(spark, data.path), expected)


def test_industry_pair_screen(spark, data):
    query = "SELECT symbol, industry_id FROM instruments WHERE industry_id IS NOT NULL"
    industries = dict(data.connection.sql(query).fetchall())
    log_closes = pivot_log_closes(data.frame("bars"))
    expected = []
    for symbol_a, symbol_b in combinations(
        sorted(industries.keys() & set(log_closes)), 2
    ):
        a, b = align_series(log_closes[symbol_a], log_closes[symbol_b])
        if (
            industries[symbol_a] == industries[symbol_b]
            and len(a) >= 100
            and np.ptp(a) * np.ptp(b) > 0
        ):
            level_corr = np.corrcoef(a, b)[0, 1]
            diff_corr = np.corrcoef(np.diff(a), np.diff(b))[0, 1]
            statistic = fit_engle_granger(a, b)[2]
            is_spurious = abs(level_corr) > 0.7 and statistic >= -3.34
            expected.append(
                (
                    symbol_a,
                    symbol_b,
                    len(a),
                    level_corr,
                    diff_corr,
                    statistic,
                    is_spurious,
                )
            )
    assert expected
    assert_same_rows(diagnostics.industry_pair_screen(spark, data.path), expected)


def test_variance_change_periods(spark, data):
    def cost(values):
        return len(values) * np.log(values.var() + 1e-10)

    def find_segments(days, values):
        splits = range(60, len(values) - 59)
        split_costs = (
            (cost(values[:split]) + cost(values[split:]), split) for split in splits
        )
        best_cost, split = min(split_costs, default=(np.inf, 0))
        if cost(values) - best_cost > 30:
            return find_segments(days[:split], values[:split]) + find_segments(
                days[split:], values[split:]
            )
        return [(days[0], days[-1], len(values), values.mean(), values.std())]

    expected = [
        (symbol, segment_number, *segment)
        for symbol, days, returns in data.series("stock_returns", "r")
        for segment_number, segment in enumerate(find_segments(days, returns), start=1)
    ]
    assert_same_rows(diagnostics.variance_change_periods(spark, data.path), expected)


def test_differencing_detects_order_of_integration(spark):
    noise = np.random.default_rng(3).normal(size=400)
    random_walk = np.cumsum(noise + 0.2)
    closes_df = make_series_df(
        spark, "close", noise=noise, walk=random_walk, curve=np.cumsum(random_walk)
    )
    orders_df = (
        difference_until_stationary(closes_df)
        .select("symbol", "differences")
        .distinct()
    )
    assert dict(orders_df.collect()) == {"noise": 0, "walk": 1, "curve": 2}


def test_autoregression_recovers_known_coefficients(spark):
    values = [0.0, 0.0]
    for shock in np.random.default_rng(0).normal(size=4000):
        values.append(1 + 0.5 * values[-1] - 0.3 * values[-2] + shock)
    fit = autoregression(make_series_df(spark, "returns", A=values), order=2).first()
    assert fit[2:] == pytest.approx((1, 0.5, -0.3, 1), abs=0.06)


def test_adf_statistic_is_null_for_deterministic_series(spark):
    closes_df = make_series_df(
        spark, "close", ramp=np.arange(80) * 0.01 + 7, seesaw=[1.1, 2.3] * 40
    )
    assert [row.statistic for row in adf_test(closes_df, "close").collect()] == [
        None,
        None,
    ]


def test_least_squares_handles_exact_and_rank_deficient_fits(spark):
    rows = [("exact", x, x * x, 1 + 2 * x - x * x) for x in (0.1, 0.7, 1.3, 2.0, 3.1)]
    rows += [("collinear", x, 3 * x, x**3) for x in (0.1, 0.7, 1.3, 2.0, 3.1)]
    rows += [("too few", 1.0, 2.0, 3.0), ("exact", None, 1.0, 1.0)]
    df = create_local_df(spark, rows, "label STRING, a DOUBLE, b DOUBLE, y DOUBLE")
    fits = {
        fit.label: fit
        for fit in least_squares(df, "y", ["a", "b"], ["label"]).collect()
    }
    assert fits["exact"].coefficients == pytest.approx([1, 2, -1])
    assert (fits["exact"].n, fits["exact"].residual_std) == (5, 0)
    assert fits["exact"].t_values == [None] * 3
    assert fits["collinear"].coefficients is None
    assert fits["too few"].coefficients is None


def test_engle_granger_distinguishes_cointegration_from_shared_drift():
    rng = np.random.default_rng(1)
    index, independent = np.cumsum(rng.normal(0.2, 1, (2, 500)), axis=1)
    cointegrated = 3 + 2 * index + rng.normal(size=500)
    assert engle_granger(cointegrated, index).statistic < ENGLE_GRANGER_CRITICAL
    assert engle_granger(independent, index).statistic > ENGLE_GRANGER_CRITICAL
    assert np.isnan(engle_granger(3 + 2 * index, index).statistic)


def test_seasonal_decompose_recovers_components_with_even_period(spark):
    trend = np.arange(16) * 0.5
    seasonal = np.tile([3.0, -1.0, -4.0, 2.0], 4)
    components_df = seasonal_decompose(
        make_series_df(spark, "close", A=trend + seasonal), "close", period=4
    )
    assert collect_column(components_df, "seasonal") == pytest.approx(seasonal)
    assert collect_column(components_df, "trend") == pytest.approx(
        [None, None, *trend[2:-2], None, None]
    )
