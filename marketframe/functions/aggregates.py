"""Aggregate expressions for variability checks and forecast error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt, when

from marketframe.functions.numeric import ColumnOrName, as_column


def varies(value: ColumnOrName) -> Column:
    """Return whether the group has at least two distinct values.

    Comparing min and max is exact, whereas a variance merged across tasks can be nonzero due to
    rounding error.
    """
    return F.min(value) < F.max(value)


def smape(predicted: ColumnOrName, actual: ColumnOrName) -> Column:
    """Return the symmetric mean absolute percentage error, in [0, 2]. 0/0 counts as zero error."""
    scale = F.abs(predicted) + F.abs(actual)
    return avg(
        when(scale == 0, 0.0).otherwise(2 * _absolute_error(predicted, actual) / scale)
    )


def mae(predicted: ColumnOrName, actual: ColumnOrName) -> Column:
    """Return the mean absolute error."""
    return avg(_absolute_error(predicted, actual))


def rmse(predicted: ColumnOrName, actual: ColumnOrName) -> Column:
    """Return the root mean squared error."""
    error = _absolute_error(predicted, actual)
    return sqrt(avg(error * error))


def error_metrics(predicted: ColumnOrName, actual: ColumnOrName) -> list[Column]:
    """Return ``smape``, ``mae`` and ``rmse`` aggregates, skipping rows missing either value."""
    return [
        smape(predicted, actual).alias("smape"),
        mae(predicted, actual).alias("mae"),
        rmse(predicted, actual).alias("rmse"),
    ]


def _absolute_error(predicted: ColumnOrName, actual: ColumnOrName) -> Column:
    return F.abs(as_column(predicted) - as_column(actual))
