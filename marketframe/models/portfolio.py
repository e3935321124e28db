"""Convert predictions for all stocks into daily portfolio weights and backtest their returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, product, try_divide

from marketframe.functions.numeric import finite_or_null
from marketframe.panel import Panel

_SPLIT_PANEL = Panel(("split",))


def backtest_portfolio(df: DataFrame, target: str = "target") -> DataFrame:
    """Compute daily returns of a ``predictions``-weighted and an equal-weighted portfolio.

    Absolute weights sum to one each day, unless all predictions are zero; a negative weight is a
    short position. Transaction costs are ignored. Returns compound within each ``split``.
    """
    weighted_return = try_divide(
        F.sum(col("predictions") * col(target)), F.sum(F.abs("predictions"))
    )
    daily = df.groupBy("date", "split").agg(
        count("*").alias("stocks"),
        coalesce(weighted_return, lit(0.0)).alias("strategy_return"),
        avg(target).alias("hold_return"),
    )
    for name in ("strategy", "hold"):
        growth_factor = product(1 + col(f"{name}_return")).over(_SPLIT_PANEL.so_far)
        daily = daily.withColumn(
            f"{name}_cumulative", finite_or_null(growth_factor - 1)
        )
    return daily
