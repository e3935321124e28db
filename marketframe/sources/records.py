"""Read and deduplicate corporate events, forecasts and saved models."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators.latest import get_latest_rows
from marketframe.sources.tables import read_table

FORECAST_KEY = ("symbol", "run_id", "date")


def current_events(events: DataFrame) -> DataFrame:
    """Return the latest version of each event by symbol, kind and date, dropping null dates."""
    return get_latest_rows(
        events.where("date IS NOT NULL"), ("symbol", "kind", "date"), ("event_id",)
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each corporate event, such as an earnings report or dividend."""
    return current_events(read_table(spark, data_dir, "corporate_events"))


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read forecasts, deduplicated by symbol, run and date."""
    return read_table(spark, data_dir, "forecasts").dropDuplicates(list(FORECAST_KEY))


def read_current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each stock's current model, which is the one with the highest ``model_id``."""
    return get_latest_rows(
        read_table(spark, data_dir, "saved_models"), ("symbol",), ("model_id",)
    )
