"""Jobs that evaluate ingested forecasts and saved models against actual returns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketframe.forecasting import evaluation
from marketframe.models.promotion import mark_promotions, validate_models
from marketframe.models.scoring import score_returns
from marketframe.sources.prices import read_returns
from marketframe.sources.records import read_current_models, read_forecasts
from marketframe.sources.tables import read_table
from marketframe.storage import Database, materialize
from marketframe.storage.splits import get_or_create_splits
from marketframe.universe import START_DATE


def compare_forecast_to_actual(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    start: date = START_DATE,
) -> DataFrame:
    """Join ingested forecasts to the saved validation split's actual returns and their mean."""
    forecasts = read_forecasts(spark, data_dir)
    splits = get_or_create_splits(database or Database.scratch(spark), data_dir, start)
    return evaluation.forecast_vs_actual(forecasts, splits.where("split = 'val'"))


def score_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    start: date = START_DATE,
) -> DataFrame:
    """Score the saved test split with each stock's latest saved model, including the actuals."""
    models = read_current_models(spark, data_dir)
    splits = get_or_create_splits(database or Database.scratch(spark), data_dir, start)
    return score_returns(splits.where("split = 'test'"), models)


def promote_saved_models(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    start: date = START_DATE,
) -> DataFrame:
    """Validate all saved models and promote each stock's best if it beats the mean baseline.

    Saves the returned metrics as ``model_metrics`` and the promoted models as ``promoted_models``.
    """
    models = read_table(spark, data_dir, "saved_models")
    database = database or Database.scratch(spark)
    splits = get_or_create_splits(database, data_dir, start)
    errors = validate_models(
        models, splits.where("split = 'train'"), splits.where("split = 'val'")
    )
    metrics = database.save(
        "model_metrics",
        mark_promotions(materialize(errors)),
        "Each saved model's errors on its stock's validation rows, and whether it was promoted.",
    )
    database.save(
        "promoted_models",
        models.join(metrics.where("promoted"), "model_id", "semi"),
        "Each stock's best saved model, if it beats the mean training return on validation.",
    )
    return metrics


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics, coverage and variance for each forecast run."""
    forecasts = read_forecasts(spark, data_dir)
    return evaluation.forecast_metrics(forecasts, read_returns(spark, data_dir))


def error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error by horizon to help choose a retraining frequency."""
    forecasts = read_forecasts(spark, data_dir)
    return evaluation.error_by_horizon(forecasts, read_returns(spark, data_dir))


def weekend_forecast_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much predictions for weekends (non-trading days) bias each forecast run."""
    return evaluation.weekend_effect(read_forecasts(spark, data_dir))


def conformal_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 90% intervals for each run's later forecasts, calibrated on its early residuals."""
    forecasts = read_forecasts(spark, data_dir)
    return evaluation.conformal_intervals(forecasts, read_returns(spark, data_dir))
