"""Jobs that produce and backtest univariate forecasts for each stock."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, get

from marketframe.forecasting import arima, backtest, calendar_models, selection
from marketframe.forecasting.changepoint import (
    TREND_PARAM_GRID,
    TrendForecaster,
    changepoint_forecast,
)
from marketframe.forecasting.horizon import DEFAULT_HORIZON
from marketframe.operators.calendars import flag_holidays
from marketframe.operators.columns import pivot_wide
from marketframe.operators.splits import chronological_split
from marketframe.panel import STOCKS
from marketframe.sources.prices import read_closes, read_returns
from marketframe.sources.tables import input_fingerprint, read_table
from marketframe.storage import Database, materialize
from marketframe.storage.splits import get_or_create_splits
from marketframe.universe import HOME_COUNTRY, START_DATE

BASELINE_CANDIDATES = ("mean", "seasonal", "arima")
SIMPLE_CANDIDATES = ("mean", "trend", "weekday")


def baseline_forecast_run(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    start: date = START_DATE,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Select each stock's best baseline model on the training split and save its forecast.

    This is the benchmark that any feature-based model must beat. Saves each candidate's holdout
    errors to ``baseline_metrics``, the refitted best models to ``baseline_models``, and their
    predictions for the next ``horizon`` calendar days to ``baseline_forecast``.
    """
    holidays = read_table(spark, data_dir, "holidays")
    tag = _baseline_fingerprint(spark, data_dir, start)
    train = (
        _read_split_returns(spark, data_dir, start)
        .where("split = 'train'")
        .select(
            *STOCKS.key, "returns", F.max("date").over(STOCKS.whole).alias("trained_to")
        )
        .where("returns IS NOT NULL")
    )
    history = materialize(
        selection.mark_holdout(flag_holidays(train, holidays, HOME_COUNTRY))
    )

    database = database or Database.scratch(spark)
    metrics = database.save(
        "baseline_metrics",
        selection.score_candidates(history, BASELINE_CANDIDATES),
        "Each candidate forecaster's errors on the latest fifth of a stock's training rows.",
    )
    with_best_model = history.join(
        metrics.where("is_best").select("symbol", "model"), "symbol"
    )
    train_ends = history.groupBy("symbol").agg(F.max("trained_to").alias("trained_to"))
    models = database.save(
        "baseline_models",
        selection.fit_models(with_best_model, BASELINE_CANDIDATES).join(
            train_ends, "symbol"
        ),
        "Each stock's best forecaster, refitted on all its training rows.",
        tag=tag,
    )
    smapes = pivot_wide(metrics, "symbol", "model", BASELINE_CANDIDATES, ["smape"])
    return database.save(
        "baseline_forecast",
        selection.forecast(models, holidays, horizon=horizon).join(smapes, "symbol"),
        "Returns with 95% bounds for the days after training, from each stock's best forecaster.",
    )


def score_baseline_winner(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    start: date = START_DATE,
) -> DataFrame:
    """Score the saved val and test splits with each stock's saved baseline model.

    Reuses ``baseline_models`` if its input fingerprint matches; otherwise runs
    ``baseline_forecast_run`` first. ``step`` is the number of days since the last training date.
    """
    database = database or Database.scratch(spark)
    if not database.versioned("baseline_models").has_tag(
        _baseline_fingerprint(spark, data_dir, start)
    ):
        baseline_forecast_run(spark, data_dir, database=database, start=start)
    splits = get_or_create_splits(database, data_dir, start)
    train_ends = (
        splits.where("split = 'train'")
        .groupBy("symbol")
        .agg(F.max("date").alias("last"))
    )
    eval_df = (
        splits.where("split != 'train'")
        .select(*STOCKS.key, "split", col("returns").alias("actual"))
        .join(train_ends, "symbol", "left")
        .join(database.table("baseline_models"), "symbol", "left")
    )
    return selection.predict(eval_df, read_table(spark, data_dir, "holidays")).select(
        *STOCKS.key,
        "split",
        datediff("date", "last").alias("step"),
        "model",
        "actual",
        avg("actual").over(STOCKS.per("split").whole).alias("mean_actual"),
        col("returns").alias("predictions"),
        "returns_lower",
        "returns_upper",
    )


def select_best_model(
    spark: SparkSession, data_dir: str, *, start: date = START_DATE
) -> DataFrame:
    """Compute holdout errors for the mean, trend and weekday models and flag each stock's best."""
    train = _read_split_returns(spark, data_dir, start).where(
        "split = 'train' AND returns IS NOT NULL"
    )
    return selection.score_candidates(selection.mark_holdout(train), SIMPLE_CANDIDATES)


def seasonal_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Forecast and save each stock's weekday returns using trend, weekday and holiday effects."""
    holidays = read_table(spark, data_dir, "holidays")
    return (database or Database.scratch(spark)).save(
        "seasonal_forecast",
        calendar_models.seasonal_forecast(
            read_returns(spark, data_dir), holidays, horizon=horizon
        ),
        "Returns with 95% bounds for the weekdays after each stock's last bar.",
    )


def arima_forecast(
    spark: SparkSession, data_dir: str, *, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Forecast each stock's weekday closes with ARIMA(1, 1, 1), including the fitted parameters."""
    forecast = arima.arima_forecast(read_closes(spark, data_dir), horizon=horizon)
    return forecast.withColumns({"phi": get("ar", 0), "theta": get("ma", 0)}).drop(
        "ar", "ma"
    )


def changepoint_trend_forecast(
    spark: SparkSession, data_dir: str, *, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Forecast daily returns and intervals from a changepoint trend, seasonality and holidays."""
    holidays = read_table(spark, data_dir, "holidays")
    return changepoint_forecast(
        read_returns(spark, data_dir), holidays, horizon=horizon
    )


def select_trend_model(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    start: date = START_DATE,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Return holdout predictions for four changepoint trend models, flagging each stock's best.

    Saves the predictions as ``trend_holdout``, each trial's hyperparameters and errors as
    ``trend_metrics``, the best models refitted on the full training split as ``trend_models``,
    and their forecast as ``trend_forecast``.
    """
    forecaster = TrendForecaster(read_table(spark, data_dir, "holidays"))
    splits = _read_split_returns(spark, data_dir, start)
    train = materialize(splits.where("split = 'train'").select(*STOCKS.key, "returns"))

    database = database or Database.scratch(spark)
    holdout = database.save(
        "trend_holdout",
        forecaster.compare(selection.mark_holdout(train.dropna()), TREND_PARAM_GRID),
        "What each bending-trend trial predicts for the latest fifth of a stock's training rows.",
    )
    metrics = database.save(
        "trend_metrics",
        holdout.drop("date", "actual", "predictions").distinct(),
        "Each bending-trend trial's settings and holdout errors.",
    )
    best_trials = metrics.where("is_best").select("symbol", "trial")
    models = database.save(
        "trend_models",
        forecaster.fit(train.join(best_trials, "symbol"), TREND_PARAM_GRID),
        "Each stock's best bending-trend forecaster, refitted on all its training rows.",
    )
    database.save(
        "trend_forecast",
        forecaster.forecast(models, horizon),
        "Returns with 95% bounds for the days after training, from each stock's best trial.",
    )
    return holdout


def walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each validation and test day one step ahead using an expanding training window."""
    return backtest.walk_forward_predict(_read_split_returns(spark, data_dir, None))


def retraining_backtest(
    spark: SparkSession, data_dir: str, *, start: date = START_DATE
) -> DataFrame:
    """Backtest daily, monthly and infrequent retraining with expanding and rolling windows."""
    return backtest.retraining_backtest(_read_split_returns(spark, data_dir, start))


def simple_vs_log_target(
    spark: SparkSession, data_dir: str, *, start: date = START_DATE
) -> DataFrame:
    """Compare simple and log returns as the prediction target for each stock."""
    return backtest.compare_targets(_read_split_returns(spark, data_dir, start))


def _baseline_fingerprint(spark: SparkSession, data_dir: str, start: date) -> str:
    return input_fingerprint(spark, data_dir, ["price_bars", "holidays"], start)


def _read_split_returns(
    spark: SparkSession, data_dir: str, start: date | None
) -> DataFrame:
    return chronological_split(read_returns(spark, data_dir, start=start))
