"""Returns and prediction targets. Each is null where a price is missing or a divisor is zero."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expm1, when

from marketframe.functions.numeric import finite_or_null, growth, log_growth
from marketframe.panel import STOCKS, Panel


def simple_returns(
    df: DataFrame, price: str = "close", name: str = "returns", *, panel: Panel = STOCKS
) -> DataFrame:
    """Add the simple return from the previous row to the current row."""
    return df.withColumn(name, growth(price, panel.lag(price)))


def log_returns(
    df: DataFrame,
    price: str = "close",
    name: str = "log_return",
    *,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Add the log return from the previous row, or null unless both prices are positive."""
    return df.withColumn(name, log_growth(price, panel.lag(price)))


def cumulative_returns(
    df: DataFrame,
    log_return: str = "log_return",
    name: str = "cumulative_return",
    *,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Add the cumulative return from a running sum of log returns, ignoring nulls."""
    return df.withColumn(
        name, finite_or_null(expm1(F.sum(log_return).over(panel.so_far)))
    )


def return_target(
    df: DataFrame,
    price: str = "close",
    name: str = "returns",
    *,
    horizon: int = 1,
    log: bool = False,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Add the forward return over the next ``horizon`` rows as the prediction target."""
    return_fn = log_growth if log else growth
    return df.withColumn(name, return_fn(panel.lead(price, horizon), price))


def horizon_targets(
    df: DataFrame,
    price: str = "close",
    *,
    horizons: Sequence[int] = (1, 5, 21),
    smoothing: int = 5,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Add the forward return ``target_<h>`` per horizon, plus two columns for the longest one.

    ``smoothed_target_<h>`` uses a ``smoothing``-row moving average of prices to reduce daily noise.
    ``date_<h>`` is the date on which the target becomes known.
    """
    max_horizon = max(horizons)
    window = panel.trailing(smoothing)
    moving_avg = when(count(price).over(window) == smoothing, avg(price).over(window))
    targets = {
        f"target_{horizon}": growth(panel.lead(price, horizon), price)
        for horizon in horizons
    }
    targets[f"smoothed_target_{max_horizon}"] = growth(
        panel.lead("_smoothed", max_horizon), "_smoothed"
    )
    targets[f"{panel.time}_{max_horizon}"] = panel.lead(panel.time, max_horizon)
    return df.withColumn("_smoothed", moving_avg).withColumns(targets).drop("_smoothed")
