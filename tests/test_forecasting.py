"""Tests for forecasting models: model equations, holdout accuracy and data leakage."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, collect_set

from marketframe.forecasting import selection
from marketframe.forecasting.arima import (
    ArimaOrder,
    arima_forecast,
    arma_prediction,
    fit_arima,
    fit_arma,
)
from marketframe.forecasting.calendar_models import seasonal_forecast
from marketframe.forecasting.changepoint import (
    FORECAST_COMPONENTS,
    TrendForecaster,
    changepoint_forecast,
)
from marketframe.plans import features, forecasts
from marketframe.sources.frames import create_local_df
from marketframe.sources.prices import read_returns
from marketframe.sources.tables import read_table
from marketframe.storage import Database
from tests.awkward import make_download
from tests.support import (
    assert_same_rows,
    make_series_df,
    collect_column,
    weekdays,
    write_table,
)


def make_holiday_df(spark, days):
    return create_local_df(
        spark, [("US", day) for day in days], "country STRING, date DATE"
    )


def simulate_arma(ar, ma, size, seed=0):
    shocks = np.random.default_rng(seed).normal(size=size)
    values = np.zeros(size)
    for t in range(2, size):
        values[t] = shocks[t] + sum(
            weight * values[t - lag] for lag, weight in enumerate(ar, 1)
        )
        values[t] += sum(weight * shocks[t - lag] for lag, weight in enumerate(ma, 1))
    return values


def test_exponential_smoothing(spark, data):
    expected = []
    for symbol, days, closes in data.series("bars", "close"):
        smoothed, level, trend = closes[0], closes[0], 0.0
        expected.append((symbol, days[0], smoothed, level, trend, level))
        for day, close in zip(days[1:], closes[1:]):
            smoothed = 0.3 * close + 0.7 * smoothed
            prev_level = level
            level = 0.3 * close + 0.7 * (level + trend)
            trend = 0.1 * (level - prev_level) + 0.9 * trend
            expected.append((symbol, day, smoothed, level, trend, level + trend))
    assert_same_rows(features.exponential_smoothing(spark, data.path), expected)


def test_holt_winters_smoothing(spark, data):
    expected = []
    for symbol, days, closes in data.series("weekday_closes", "close"):
        states = [
            (closes[:5].mean(), 0.0, close - closes[:5].mean(), None)
            for close in closes[:5]
        ]
        for close in closes[5:]:
            level = states[-1][0]
            trend = states[-1][1]
            season = states[-5][2]
            new_level = 0.3 * (close - season) + 0.7 * (level + trend)
            new_trend = 0.1 * (new_level - level) + 0.9 * trend
            new_season = 0.2 * (close - level - trend) + 0.8 * season
            states.append((new_level, new_trend, new_season, level + trend + season))
        if len(closes) >= 10:
            expected += [(symbol, day, *state) for day, state in zip(days, states)]
    assert_same_rows(features.holt_winters_smoothing(spark, data.path), expected)


def test_arima_forecast_matches_recursion_and_fits_no_worse_than_ar1(spark, data):
    result = forecasts.arima_forecast(spark, data.path).toArrow()
    parameters = result.to_pandas().groupby("symbol")[["drift", "phi", "theta"]].first()
    expected = []
    for symbol, days, closes in data.series("weekday_closes", "close"):
        if len(closes) < 60:
            continue
        drift, phi, theta = parameters.loc[symbol]
        diffs, shocks = np.diff(closes), [0.0]
        for prev_diff, diff in zip(diffs, diffs[1:]):
            shocks.append(diff - drift - phi * prev_diff - theta * shocks[-1])
        design = np.column_stack([np.ones(len(diffs) - 1), diffs[:-1]])
        ar_residuals = diffs[1:] - design @ np.linalg.lstsq(design, diffs[1:])[0]
        assert abs(theta) < 1
        assert np.dot(shocks, shocks) <= ar_residuals @ ar_residuals * (1 + 1e-9)

        level = closes[-1]
        diff = diffs[-1]
        shock = shocks[-1]
        for step, day in enumerate(weekdays(101, str(days[-1]))[1:], start=1):
            diff = drift + phi * diff + theta * shock
            shock = 0.0
            level += diff
            expected.append((symbol, day, step, level, drift, phi, theta))
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("ar", "differences", "ma"),
    [([0.6], 1, [0.3]), ([0.5, -0.3], 0, [0.4, 0.5]), ([], 2, [-0.6]), ([0.7], 0, [])],
)
def test_arima_recovers_known_parameters(spark, ar, differences, ma):
    values = simulate_arma(ar, ma, 5000)
    for _ in range(differences):
        values = np.cumsum(values)
    order = ArimaOrder(len(ar), differences, len(ma))
    fit = fit_arima(make_series_df(spark, "close", A=values), "close", order).first()
    assert (*fit.ar, *fit.ma, fit.shock_std) == pytest.approx((*ar, *ma, 1), abs=0.05)


def test_arima_extrapolates_linear_trend(spark):
    forecast = arima_forecast(
        make_series_df(spark, "close", A=5 + 0.1 * np.arange(70)), horizon=3
    )
    assert collect_column(forecast, "forecast") == pytest.approx([12.0, 12.1, 12.2])


def test_arima_handles_extreme_values(spark):
    random_walk = 100 + np.cumsum(simulate_arma([0.5], [0.2], 70))
    series = {
        "plain": random_walk,
        "scaled": random_walk * 2e300,
        "spiked": np.append(2e150, random_walk),
    }
    forecast = arima_forecast(make_series_df(spark, "close", **series), horizon=1)
    plain, scaled, spiked = collect_column(forecast, "forecast")
    assert scaled == pytest.approx(plain * 2e300) and np.isfinite(spiked)


def test_closed_form_arma_prediction_matches_recursive_forecast(spark):
    history = make_series_df(spark, "returns", A=2 + simulate_arma([0.8], [0.2], 500))
    forecast = arima_forecast(history, "returns", ArimaOrder(1, 0, 1), horizon=12)
    joined_df = forecast.join(fit_arma(history, "returns"), "symbol").withColumn(
        "closed", arma_prediction()
    )
    assert collect_column(joined_df, "closed") == pytest.approx(
        collect_column(joined_df, "forecast")
    )


def test_arma_model_is_stable_with_trailing_outlier(spark):
    returns = [*np.random.default_rng(0).normal(0, 0.01, 60), -0.99, 99.0]
    model = (
        fit_arma(make_series_df(spark, "returns", A=returns), "returns").first().arma
    )
    assert max(abs(model.phi), abs(model.theta)) < 1


def test_seasonal_forecast_recovers_trend_weekday_and_holiday_effects(spark):
    days = weekdays(70)
    holidays = days[7::20]
    signal = [
        0.001 * (day - days[0]).days + (9 if day in holidays else day.weekday())
        for day in days
    ]
    history = make_series_df(spark, "returns", A=signal[:60])
    forecast = seasonal_forecast(history, make_holiday_df(spark, holidays), horizon=10)
    assert collect_column(forecast, "date") == days[60:]
    assert collect_column(forecast, "returns") == pytest.approx(signal[60:])


def test_changepoint_forecast_tracks_trend_change_and_ignores_noise(spark):
    days = weekdays(1100)
    holidays = days[10::37]
    elapsed_days = np.array([(day - days[0]).days for day in days])
    signal = (
        0.004 * np.abs(elapsed_days - 700)
        + 0.5 * np.sin(2 * np.pi * elapsed_days / 365.25)
        + [0.4 * (day.weekday() == 0) - (day in holidays) for day in days]
    )
    noise = np.random.default_rng(0).normal(0, 0.2, len(days))
    history = make_series_df(
        spark, "returns", signal=(signal + noise)[:1030], noise=noise[:1030]
    )
    forecast = changepoint_forecast(
        history, make_holiday_df(spark, holidays)
    ).toPandas()

    for symbol, mean in (("signal", signal[1030:]), ("noise", np.zeros(70))):
        rows = forecast[forecast.symbol == symbol].set_index("date").loc[days[1030:]]
        actual = mean + noise[1030:]
        assert np.abs(rows.returns - mean).mean() < 0.07
        assert (
            (rows.returns_lower < actual) & (actual < rows.returns_upper)
        ).mean() > 0.85
    assert (forecast[pd.to_datetime(forecast.date).dt.weekday >= 5].weekly == 0).all()


def test_changepoint_trend_forecast_covers_every_stock(spark, data):
    forecast = forecasts.changepoint_trend_forecast(spark, data.path).toPandas()
    symbol_stats = (
        data.frame("stock_returns").groupby("symbol").agg({"r": "count", "date": "max"})
    )
    assert sorted(zip(forecast.symbol, forecast.date, forecast.step)) == [
        (symbol, last_date + timedelta(step), step)
        for symbol, last_date in symbol_stats.date.items()
        for step in range(1, 101)
    ]
    return_counts = forecast.symbol.map(symbol_stats.r)
    assert (forecast.returns.notna() == (return_counts >= 1)).all()
    is_bounded = forecast.returns.between(
        forecast.returns_lower, forecast.returns_upper
    )
    assert (is_bounded == (return_counts >= 2)).all()
    assert np.allclose(
        forecast[list(FORECAST_COMPONENTS)].sum(axis=1), forecast.returns.fillna(0)
    )


def test_short_series_get_yearly_seasonality_and_outliers_are_not_clipped(spark):
    seasonal = np.sin(2 * np.pi * np.arange(400) / 260.9)
    spiked = np.where(np.arange(400) == 200, 400, 0.01 * (-1) ** np.arange(400))
    history = make_series_df(spark, "returns", seasonal=seasonal, spiked=spiked)
    forecast = (
        changepoint_forecast(history, make_holiday_df(spark, []))
        .toPandas()
        .set_index("symbol")
    )
    assert forecast.yearly["seasonal"].abs().max() > 0.5
    assert forecast.returns_upper["spiked"].mean() == pytest.approx(
        1.96 * spiked.std(), rel=0.05
    )


def test_changepoint_model_outperforms_linear_trend_on_piecewise_data(
    spark, tmp_path, database
):
    days = weekdays(750)
    returns = 1e-5 * np.abs([(day - days[210]).days for day in days])
    closes = {
        "A": np.cumprod(1 + returns),
        "B": np.cumprod(1 + returns * (np.arange(750) <= 420)),
    }
    rows = [
        make_download(symbol, *bar)
        for symbol, series in closes.items()
        for bar in zip(days, series)
    ]
    write_table(tmp_path, "price_bars", rows)
    write_table(tmp_path, "holidays", [])
    result = forecasts.select_trend_model(spark, str(tmp_path), database=database)
    baselines_df = forecasts.select_best_model(spark, str(tmp_path)).where(
        "symbol = 'A'"
    )
    linear_trend = baselines_df.where("model = 'trend'").first()

    df_a, df_b = (result.where(col("symbol") == symbol) for symbol in "AB")
    assert_same_rows(
        *(df.select("trial", "date", "predictions") for df in (df_a, df_b))
    )
    trials = database.table("trend_metrics").where("symbol = 'A'").toPandas()
    assert df_a.count() == 4 * linear_trend.n and trials.settings.nunique() == 4
    assert trials.rmse.min() < 0.05 * linear_trend.rmse
    assert list(trials.smape[trials.is_best]) == [trials.smape.min()]

    reproduced_df = TrendForecaster(make_holiday_df(spark, [])).forecast(
        database.table("trend_models")
    )
    assert_same_rows(reproduced_df, database.table("trend_forecast"))
    assert reproduced_df.count() == 200 and collect_column(reproduced_df, "date")[
        0
    ] == days[524] + timedelta(1)


def test_changepoint_models_do_not_overfit(spark, market):
    trials = forecasts.select_trend_model(spark, market.path).toPandas()
    mean_baseline = (
        market.expected("select_best_model").to_pandas().query("model == 'mean'")
    )
    rmse_ratios = (
        trials.groupby("symbol").rmse.min() / mean_baseline.set_index("symbol").rmse
    )
    assert (
        set(trials.symbol) == set(mean_baseline.symbol)
        and np.isfinite(trials.predictions).all()
    )
    assert rmse_ratios.median() < 1.02


def test_changepoint_forecast_out_of_sample_coverage_and_error(spark, market):
    history = read_returns(spark, market.path).where("date < '2023-11-01'")
    forecast = changepoint_forecast(history, read_table(spark, market.path, "holidays"))
    rows = forecast.toPandas().merge(market.frame("stock_returns").dropna(subset="r"))
    assert 0.9 <= rows.r.between(rows.returns_lower, rows.returns_upper).mean() <= 0.99
    assert (rows.returns - rows.r).abs().mean() < 1.02 * rows.r.abs().mean()


class TestBaselineRun:
    @pytest.fixture(scope="class")
    @staticmethod
    def run(spark, market):
        database = Database.scratch(spark)
        return database, forecasts.baseline_forecast_run(
            spark, market.path, database=database
        )

    def test_selects_model_with_lowest_holdout_error(self, run, market):
        forecast = run[1].toPandas()
        splits = market.frame("save_return_splits")
        train_by_symbol = splits[splits.split == "train"].groupby("symbol")
        eligible_train = train_by_symbol.filter(
            lambda group: group.returns.count() >= 30
        )
        assert set(forecast.symbol) == set(eligible_train.symbol)
        for symbol, train in eligible_train.groupby("symbol"):
            rows = forecast[forecast.symbol == symbol]
            returns = train.returns.dropna().to_numpy()
            fit_returns, holdout = np.split(returns, [len(returns) - len(returns) // 5])
            denominators = np.maximum(abs(fit_returns.mean()) + abs(holdout), 1e-300)
            smapes = rows.filter(like="smape_").drop_duplicates().squeeze()
            errors = abs(fit_returns.mean() - holdout)
            assert smapes.smape_mean == pytest.approx(
                np.mean(2 * errors / denominators)
            )
            assert set(rows.model) == {smapes.idxmin().removeprefix("smape_")}
            assert sorted(rows.date - train.date.max()) == list(
                map(timedelta, range(1, 101))
            )
            assert np.allclose(rows[rows.model == "mean"].returns, returns.mean())

    def test_prediction_intervals_cover_most_out_of_sample_returns(self, run, market):
        rows = run[1].toPandas().merge(market.frame("stock_returns").dropna(subset="r"))
        assert len(rows) >= 2000
        assert rows.returns.between(rows.returns_lower, rows.returns_upper).all()
        assert (
            0.85
            <= rows.r.between(rows.returns_lower, rows.returns_upper).mean()
            <= 0.995
        )

    def test_saved_models_reproduce_forecast(self, run, spark, market):
        database, forecast = run
        holidays = read_table(spark, market.path, "holidays")
        reproduced_df = selection.forecast(
            database.versioned("baseline_models").read(), holidays
        )
        assert_same_rows(reproduced_df, forecast.select(reproduced_df.columns))
        evaluated_models = (
            database.table("baseline_metrics").agg(collect_set("model")).first()[0]
        )
        assert sorted(evaluated_models) == sorted(forecasts.BASELINE_CANDIDATES)

    def test_scores_saved_best_model_without_refitting(
        self, run, spark, market, monkeypatch
    ):
        database, forecast = run
        monkeypatch.delattr(selection, "fit_models")
        scores = forecasts.score_baseline_winner(
            spark, market.path, database=database
        ).toPandas()
        holdout = market.frame("save_return_splits").query("split != 'train'")
        holdout = holdout.assign(
            mean=holdout.groupby(["symbol", "split"]).returns.transform("mean")
        )
        joined = scores.merge(holdout, validate="1:1")
        assert len(joined) == len(scores) == len(holdout)
        assert np.allclose(joined.actual, joined.returns, equal_nan=True)
        assert np.allclose(joined.mean_actual, joined["mean"], equal_nan=True)

        in_horizon = scores.merge(
            forecast.toPandas(), on=["symbol", "date", "step", "model"]
        )
        assert len(in_horizon) == (scores.model.notna() & (scores.step <= 100)).sum()
        assert np.allclose(in_horizon.predictions, in_horizon.returns)
        assert np.allclose(in_horizon.returns_upper_x, in_horizon.returns_upper_y)
        assert (scores.returns_lower.notna() == scores.model.notna()).all()
        non_null = scores.dropna()
        assert (
            0.8
            <= non_null.actual.between(
                non_null.returns_lower, non_null.returns_upper
            ).mean()
            <= 0.995
        )

    def test_prices_after_training_period_do_not_affect_forecast(self, spark, tmp_path):
        closes = 100 + np.cumsum(np.random.default_rng(0).normal(size=100))
        perturbed_closes = np.append(closes[:70], closes[70:] * np.arange(2, 32))
        rows = [
            make_download(symbol, day, close)
            for symbol, series in (("A", closes), ("B", perturbed_closes))
            for day, close in zip(weekdays(100), series)
        ]
        write_table(tmp_path, "price_bars", rows)
        write_table(tmp_path, "holidays", [])
        forecast = forecasts.baseline_forecast_run(spark, str(tmp_path))
        df_a, df_b = (
            forecast.where(col("symbol") == symbol).drop("symbol") for symbol in "AB"
        )
        assert df_a.count() == 100
        assert_same_rows(df_a, df_b)
