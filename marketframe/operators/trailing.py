"""Compute trailing-window moments at a cost independent of the window size.

Spark recomputes a sliding frame for every row, so a one-year window costs 250 updates per row.
This module splits each series into blocks of the window size. Every window is then a suffix of
one block plus a prefix of the next, and both are running aggregates. Values are never subtracted
from a running total, so an outlier leaves no rounding error once it is outside the window.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import desc, expr, floor, lag, struct

from marketframe.functions.numeric import ColumnOrName, as_column
from marketframe.panel import STOCKS, Panel


def trailing_moments(
    df: DataFrame,
    rows: int,
    x: ColumnOrName,
    y: ColumnOrName | None = None,
    *,
    name: str = "trailing",
    panel: Panel = STOCKS,
) -> DataFrame:
    """Add a struct of statistics over the last ``rows`` rows, ignoring rows with a null input.

    Its fields are ``n``, ``mean_x``, ``min_x``, ``max_x`` and the sum of squared deviations ``xx``,
    which is exactly zero for constant values. If ``y`` is given, the struct also has the same
    fields for ``y`` and the sum of cross-deviations ``xy``.
    """
    variables = "x" if y is None else "xy"
    inputs = {
        f"_{var}": as_column(column).cast("double")
        for var, column in zip(variables, (x, y))
    }
    block_panel = panel.per("_block")
    suffix_window = (
        Window.partitionBy(*block_panel.by)
        .orderBy(desc(panel.time))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Ordering by block first gives the same row order, but lets Spark reuse the previous sort.
    series_window = Window.partitionBy(*panel.by).orderBy("_block", panel.time)
    return (
        df.withColumns({**inputs, "_block": floor((panel.position() - 1) / rows)})
        .withColumn("_rest", _part(variables, suffix_window))
        .withColumn("_new", _part(variables, block_panel.so_far))
        .withColumn("_old", lag("_rest", rows).over(series_window))
        .withColumn(name, _merge_moments(variables))
        .drop(*inputs, "_block", "_rest", "_new", "_old")
    )


def _part(variables: str, window: WindowSpec) -> Column:
    """Compute the count, sums, min, max and covariances of a window's rows with no null input."""
    all_not_null = " AND ".join(f"_{var} IS NOT NULL" for var in variables)
    masked = {var: f"if({all_not_null}, _{var}, NULL)" for var in variables}
    fields = {"n": f"count({masked['x']})"}
    for var in variables:
        for agg_name in ("sum", "min", "max"):
            fields[f"{agg_name}_{var}"] = f"{agg_name}({masked[var]})"
    for a, b in combinations_with_replacement(variables, 2):
        fields[a + b] = f"covar_pop({masked[a]}, {masked[b]})"
    return struct(
        *(expr(sql).over(window).alias(field) for field, sql in fields.items())
    )


def _merge_moments(variables: str) -> Column:
    """Merge the partial aggregates ``_old`` and ``_new`` into moments. Either may be empty."""
    n = "nvl(_old.n, 0) + _new.n"
    fields = {"n": n}
    mean_delta = {}
    has_variance = {}
    for var in variables:
        old_sum = f"_old.sum_{var}"
        new_sum = f"_new.sum_{var}"
        min_sql = fields[f"min_{var}"] = f"least(_old.min_{var}, _new.min_{var})"
        max_sql = fields[f"max_{var}"] = f"greatest(_old.max_{var}, _new.max_{var})"
        fields[f"mean_{var}"] = (
            f"try_divide(nvl({old_sum}, 0) + nvl({new_sum}, 0), {n})"
        )
        mean_delta[var] = f"({new_sum} / _new.n - {old_sum} / _old.n)"
        has_variance[var] = f"{min_sql} < {max_sql}"
    for a, b in combinations_with_replacement(variables, 2):
        within = f"nvl(_old.{a}{b} * _old.n, 0) + nvl(_new.{a}{b} * _new.n, 0)"
        between = f"if(_old.n * _new.n > 0, {mean_delta[a]} * {mean_delta[b]} * _old.n * _new.n / ({n}), 0)"
        fields[a + b] = (
            f"if({has_variance[a]} AND {has_variance[b]}, {within} + {between}, 0)"
        )
    return struct(*(expr(f"{sql} AS {field}") for field, sql in fields.items()))
