"""Backward-looking window features for each series. No result depends on a later row."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    last,
    stddev_samp,
)

from marketframe.functions.names import quoted
from marketframe.functions.numeric import safe_divide
from marketframe.operators.trailing import trailing_moments
from marketframe.panel import STOCKS, Panel


def lag_features(
    df: DataFrame, columns: Sequence[str], offset: int = 1, *, panel: Panel = STOCKS
) -> DataFrame:
    """Replace each column with its value ``offset`` rows earlier to prevent same-day leakage."""
    return df.withColumns({name: panel.lag(quoted(name), offset) for name in columns})


def forward_fill(
    df: DataFrame, columns: Sequence[str] | None = None, *, panel: Panel = STOCKS
) -> DataFrame:
    """Fill nulls with the last non-null value in ``columns`` (default: all non-key columns).

    Leading nulls are not filled. Do not use this on a target column, whose last value is unknown.
    """
    if columns is None:
        columns = [name for name in df.columns if name not in panel.key]
    expanding_window = panel.so_far
    return df.withColumns(
        {
            name: last(quoted(name), ignorenulls=True).over(expanding_window)
            for name in columns
        }
    )


def rolling_stats(
    df: DataFrame, column: str = "close", rows: int = 20, *, panel: Panel = STOCKS
) -> DataFrame:
    """Add ``rolling_mean``, ``_std``, ``_min`` and ``_max`` where all ``rows`` values exist."""
    statistics = {
        "rolling_mean": "_recent.mean_x",
        "rolling_std": "sqrt(try_divide(_recent.xx, _recent.n - 1))",
        "rolling_min": "_recent.min_x",
        "rolling_max": "_recent.max_x",
    }
    full_window_stats = {
        name: expr(f"if(_recent.n = {rows}, {sql}, NULL)")
        for name, sql in statistics.items()
    }
    with_moments = trailing_moments(df, rows, column, name="_recent", panel=panel)
    return with_moments.withColumns(full_window_stats).drop("_recent")


def expanding_stats(
    df: DataFrame, column: str = "close", *, panel: Panel = STOCKS
) -> DataFrame:
    """Add expanding-window ``n``, ``running_mean``, ``running_std`` and ``<column>_to_mean``."""
    expanding_window = panel.so_far
    with_stats = df.withColumns(
        {
            "n": count(column).over(expanding_window),
            "running_mean": avg(column).over(expanding_window),
            "running_std": stddev_samp(column).over(expanding_window),
        }
    )
    return with_stats.withColumn(
        f"{column}_to_mean", safe_divide(column, "running_mean")
    )


def impute_rolling_mean(
    df: DataFrame, columns: Sequence[str], rows: int = 5, *, panel: Panel = STOCKS
) -> DataFrame:
    """Impute nulls with the mean of the observed values in the preceding ``rows`` rows.

    Imputed values understate variance, so they are flagged in ``<column>_imputed``.
    """
    preceding_window = panel.before(rows)
    means = {f"_mean_{name}": avg(name).over(preceding_window) for name in columns}
    imputed = {}
    for name, mean_column in zip(columns, means):
        imputed[name] = coalesce(name, mean_column)
        imputed[f"{name}_imputed"] = isnull(name) & isnotnull(mean_column)
    return df.withColumns(means).withColumns(imputed).drop(*means)


def difference(
    column: str, *, lag: int = 1, order: int = 1, panel: Panel = STOCKS
) -> Column:
    """Return ``column`` differenced ``order`` times at a lag of ``lag`` rows."""
    terms = [
        col(column),
        *(panel.lag(column, lag * step) for step in range(1, order + 1)),
    ]
    for _ in range(order):
        terms = [current - previous for current, previous in pairwise(terms)]
    return terms[0]


def first_rows(df: DataFrame, rows: int, *, panel: Panel = STOCKS) -> DataFrame:
    """Return the first ``rows`` rows of each series, such as those within a model's horizon."""
    numbered = df.withColumn("_position", panel.position())
    return numbered.where(col("_position") <= rows).drop("_position")
