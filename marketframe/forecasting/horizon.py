"""Helpers for forecast horizons and prediction intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_add, explode, lit, sequence

from marketframe.functions.dates import add_weekdays
from marketframe.functions.numeric import Z_95

DEFAULT_HORIZON = 100


def explode_future_days(
    df: DataFrame,
    last_day: str,
    horizon: int = DEFAULT_HORIZON,
    *,
    weekends: bool = False,
    time: str = "date",
) -> DataFrame:
    """Explode each row into the ``horizon`` days after ``last_day``, numbered by ``step``.

    Only weekdays are generated unless ``weekends`` is set.
    """
    steps_df = df.withColumn("step", explode(sequence(lit(1), lit(horizon))))
    add_days = date_add if weekends else add_weekdays
    return steps_df.withColumn(time, add_days(last_day, "step"))


def prediction_interval_columns(
    name: str, prediction: Column, std_error: Column, z: float = Z_95
) -> list[Column]:
    """Return ``name``, with ``<name>_lower`` and ``<name>_upper`` ``z`` standard errors from it."""
    return [
        prediction.alias(name),
        (prediction - z * std_error).alias(f"{name}_lower"),
        (prediction + z * std_error).alias(f"{name}_upper"),
    ]
