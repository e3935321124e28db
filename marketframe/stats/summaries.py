"""Column-level summary statistics."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    kurtosis,
    lit,
    skewness,
    stddev_samp,
    struct,
    var_samp,
    when,
    xxhash64,
)

from marketframe.functions.aggregates import varies
from marketframe.functions.names import quoted
from marketframe.operators.columns import numeric_columns
from marketframe.operators.kernels import Columns, apply_per_series
from marketframe.operators.matrix import FeatureMatrix
from marketframe.panel import STOCKS, Panel
from marketframe.stats.quantiles import approximate_quantiles, quantile_name

QUARTILES = (0.25, 0.5, 0.75)

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a standard error below 1%.
_SKETCH_BITS = 14


def describe(table: DataFrame | FeatureMatrix, *, panel: Panel = STOCKS) -> DataFrame:
    """Compute summary statistics for each series and numeric column.

    Returns ``n``, ``mean``, ``std``, ``min``, exact quartiles and ``max``. Each series is sorted
    as a single matrix, because unpivoting a wide table for Spark's ``percentile`` would multiply
    the row count by the number of columns.
    """
    matrix = FeatureMatrix.of(table)
    stat_names = ("mean", "std", "min", *map(quantile_name, QUARTILES), "max")
    schema = "column_name STRING, n BIGINT, " + ", ".join(
        f"{name} DOUBLE" for name in stat_names
    )
    kernel = partial(_describe, names=matrix.names)
    return apply_per_series(matrix.rows, kernel, [matrix.values], schema, panel)


def describe_approx(df: DataFrame, *, accuracy: int = 2_500) -> DataFrame:
    """Like ``describe``, but across all rows, with approximate quartiles and ``n_distinct``."""
    names = numeric_columns(df)

    def profile_column(name: str) -> Column:
        raw_value = col(quoted(name))
        value = col(quoted(name)).cast("double")
        sketch = hll_sketch_agg(
            when(isnotnull(raw_value), xxhash64(raw_value)), _SKETCH_BITS
        )
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("n"),
            hll_sketch_estimate(sketch).alias("n_distinct"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("std"),
            F.min(value).alias("min"),
            *approximate_quantiles(value, QUARTILES, accuracy),
            F.max(value).alias("max"),
        )

    return df.agg(array(*map(profile_column, names)).alias("profiles")).select(
        inline("profiles")
    )


def distribution_moments(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Compute distribution moments and the Jarque-Bera statistic for each group.

    Returns ``n``, ``mean``, ``variance``, ``skewness``, excess ``kurtosis`` and ``jarque_bera``.
    The statistic is near zero for normal data; a value above 6 rejects normality at the 5% level.
    """
    moments = df.groupBy(*by).agg(
        count(value_col).alias("n"),
        avg(value_col).alias("mean"),
        var_samp(value_col).alias("variance"),
        when(varies(value_col), skewness(value_col)).alias("skewness"),
        when(varies(value_col), kurtosis(value_col)).alias("kurtosis"),
    )
    jarque_bera = expr("n / 6 * (skewness * skewness + kurtosis * kurtosis / 4)")
    return moments.withColumn("jarque_bera", jarque_bera)


def _describe(matrix: np.ndarray, names: Sequence[str]) -> Columns:
    sorted_values = matrix.T.copy()
    sorted_values.sort()
    is_valid = ~np.isnan(sorted_values)
    counts = is_valid.sum(axis=1)

    def quantile(probability: float) -> np.ndarray:
        position = np.maximum(counts - 1, 0) * probability
        column_indices = np.arange(len(names))
        lower = sorted_values[column_indices, np.floor(position).astype(int)]
        upper = sorted_values[column_indices, np.ceil(position).astype(int)]
        return lower + (upper - lower) * (position % 1)

    # Center on the median so that the deviations of a constant column are exactly zero.
    median = quantile(0.5)
    centered = np.where(is_valid, sorted_values - median[:, None], 0.0)
    with np.errstate(invalid="ignore", divide="ignore"):
        offset = centered.sum(axis=1) / counts
        std = np.sqrt(
            (np.einsum("ij,ij->i", centered, centered) - counts * offset**2)
            / (counts - 1)
        )
    return {
        "column_name": names,
        "n": counts,
        "mean": median + offset,
        "std": std,
        "min": quantile(0),
        **{
            quantile_name(probability): quantile(probability)
            for probability in QUARTILES
        },
        "max": quantile(1),
    }
