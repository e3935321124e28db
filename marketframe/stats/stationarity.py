"""Test whether series are stationary, and difference those that are not."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    when,
)

from marketframe.operators.windows import difference
from marketframe.panel import STOCKS, Panel
from marketframe.stats.least_squares import least_squares

# Asymptotic 5% critical value of the Dickey-Fuller test with a constant (MacKinnon, 2010).
ADF_CRITICAL = -2.86


def adf_test(
    df: DataFrame,
    value: str,
    lags: int = 5,
    *,
    min_values: int = 50,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each series' non-null values.

    The first difference is regressed on the lagged level and ``lags`` lagged differences, over
    ``n`` rows. A series is ``stationary`` if its ``statistic`` rejects a unit root at the 5% level.
    Both columns are null if the fit is not unique or is exact.
    """
    return _test_differences(df, value, lags, 0, min_values, panel).drop("differences")


def difference_until_stationary(
    df: DataFrame,
    value: str = "close",
    max_order: int = 2,
    *,
    lags: int = 5,
    min_values: int = 50,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Return each series as ``value`` after the fewest ``differences`` that make it ``stationary``.

    A series that fails the ADF test at every order is differenced ``max_order`` times. All orders
    are tested in a single pass rather than one pass per order.
    """
    adf_df = _test_differences(df, value, lags, max_order, min_values, panel)
    min_order = F.min(when(col("stationary"), col("differences")))
    selected_orders_df = adf_df.groupBy(*panel.by).agg(
        coalesce(min_order, lit(max_order)).alias("differences"),
        isnotnull(min_order).alias("stationary"),
    )
    diff_exprs = (
        difference(value, order=order, panel=panel) for order in range(max_order + 1)
    )
    return (
        df.where(isnotnull(value))
        .select(*panel.key, array(*diff_exprs).alias("orders"))
        .join(selected_orders_df, list(panel.by))
        .select(
            *panel.key,
            "differences",
            "stationary",
            expr("orders[differences] AS value"),
        )
        .where("value IS NOT NULL")
    )


def _test_differences(
    df: DataFrame, value: str, lags: int, max_order: int, min_values: int, panel: Panel
) -> DataFrame:
    """Run the ADF test at differencing orders 0 to ``max_order``, reusing one set of lags."""
    lag_cols = {
        f"_back{lag}": panel.lag(value, lag) for lag in range(lags + max_order + 2)
    }
    lagged_df = df.where(isnotnull(value)).withColumns(
        {**lag_cols, "_mean": avg(value).over(panel.whole)}
    )

    diff_names = [f"change{lag}" for lag in range(lags + 1)]
    levels, centre, regression_structs = list(lag_cols), "_mean", []
    for order in range(max_order + 1):
        diffs = [f"({current} - {previous})" for current, previous in pairwise(levels)]
        fields = [f"{order} AS differences", f"{levels[1]} - {centre} AS level"]
        fields += [f"{diff} AS {name}" for diff, name in zip(diffs, diff_names)]
        regression_structs.append(f"struct({', '.join(fields)})")
        levels, centre = diffs, "0"

    stacked_df = lagged_df.select(
        *panel.by, inline(array(*map(expr, regression_structs)))
    )
    target, *lagged_diffs = diff_names
    fits = least_squares(
        stacked_df, target, ["level", *lagged_diffs], [*panel.by, "differences"]
    )
    statistic = get("t_values", 1)
    return fits.where(col("n") + col("differences") + lags + 1 >= min_values).select(
        *panel.by,
        "differences",
        "n",
        statistic.alias("statistic"),
        (statistic < ADF_CRITICAL).alias("stationary"),
    )
