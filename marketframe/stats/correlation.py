"""Pearson correlations over pairwise-complete rows (rows where both columns have a value).

The correlation is null if either column is constant on those rows. Spark's built-in ``corr`` raises
an error in that case, which is common for dividends, splits and filled macro indicators.
"""

from collections.abc import Sequence
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, row_number, sqrt, when

from marketframe.operators.kernels import Columns, apply_per_series
from marketframe.operators.matrix import FeatureMatrix
from marketframe.operators.trailing import trailing_moments
from marketframe.panel import STOCKS, Panel
from marketframe.sources.frames import create_local_df
from marketframe.stats.moments import ALL_ROWS, column_moments, compute_moments


def correlation_matrix(table: DataFrame | FeatureMatrix) -> DataFrame:
    """Compute ``n`` and ``correlation`` over all rows for each pair of numeric columns.

    Each pair appears once, with its two column names in sorted order.
    """
    matrix = FeatureMatrix.of(table)
    num_cols = len(matrix.names)
    moments = compute_moments(matrix).get(ALL_ROWS)
    n, _, _, aa, bb, ab = (
        moments.pairs if moments else np.zeros((6, num_cols, num_cols))
    )
    has_variance = (aa > 0) & (bb > 0)
    correlations = (ab / np.sqrt(np.where(has_variance, aa * bb, 1))).astype(float)
    rows = [
        (
            *sorted((name_a, name_b)),
            int(n[i, j]),
            correlations[i, j] if has_variance[i, j] else None,
        )
        for (i, name_a), (j, name_b) in combinations(enumerate(matrix.names), 2)
    ]
    schema = "column_a STRING, column_b STRING, n BIGINT, correlation DOUBLE"
    return create_local_df(matrix.rows.sparkSession, rows, schema)


def rank_features(
    table: DataFrame | FeatureMatrix,
    target: str = "returns",
    *,
    top: int = 10,
    min_rows: int = 30,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Return the ``top`` numeric columns per series by absolute correlation with ``target``.

    Correlations are compared to six decimal places, and ties are broken by column name.
    """
    matrix = FeatureMatrix.of(table)
    correlations_df = apply_per_series(
        matrix.rows,
        partial(
            _target_correlations, names=matrix.names, target=matrix.names.index(target)
        ),
        [matrix.values],
        "feature STRING, n BIGINT, correlation DOUBLE",
        panel,
    ).where(
        (col("feature") != target) & (col("n") >= min_rows) & isnotnull("correlation")
    )
    rank_window = Window.partitionBy(*panel.by).orderBy(
        desc(F.round(F.abs("correlation"), 6)), "feature"
    )
    rank = row_number().over(rank_window).alias("place")
    ranked_df = correlations_df.select(*panel.by, rank, "feature", "n", "correlation")
    return ranked_df.where(col("place") <= top)


def rolling_correlation(
    df: DataFrame,
    x: str,
    y: str,
    window_size: int = 60,
    *,
    min_rows: int = 30,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Add the ``correlation`` of the ``n`` complete pairs in the trailing ``window_size`` rows."""
    n, *sums = (col(f"_recent.{field}") for field in ("n", "xy", "xx", "yy"))
    moments_df = trailing_moments(df, window_size, x, y, name="_recent", panel=panel)
    correlation = when(n >= min_rows, _pearson(*sums))
    return moments_df.withColumns({"n": n, "correlation": correlation}).drop("_recent")


def _pearson(sum_products: Column, sum_sq_a: Column, sum_sq_b: Column) -> Column:
    return when(
        (sum_sq_a > 0) & (sum_sq_b > 0), sum_products / sqrt(sum_sq_a * sum_sq_b)
    )


def _target_correlations(
    matrix: np.ndarray, names: Sequence[str], target: int
) -> Columns:
    moments = column_moments(matrix, matrix[:, [target]])
    with np.errstate(invalid="ignore"):
        correlation = moments.ab / np.sqrt(moments.aa * moments.bb)
    return {"feature": names, "n": moments.n, "correlation": correlation}
