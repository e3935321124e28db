"""Grouped ordinary least squares, computed entirely in the JVM.

A single aggregation sums each group's cross products. The normal equations are then solved within
each aggregated row using the sweep operator (Goodnight, 1979), which yields the coefficients, the
residual sum of squares and the standard errors together.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from marketframe.functions.names import quoted

# A variable is treated as collinear with the preceding ones when less than this fraction of its
# sum of squares is unexplained. Rounding error alone leaves about 1e-15.
TOLERANCE = 1e-11


def least_squares(
    df: DataFrame, target: str, regressors: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Regress ``target`` on ``regressors`` within each group, ignoring rows with missing values.

    Returns ``by``, ``n``, ``coefficients``, ``t_values`` and ``residual_std``. The arrays list the
    intercept first, then ``regressors`` in order. Estimates are null if the fit is not unique, and
    t-values are also null if it is exact. Centre any regressor that varies little relative to its
    mean.
    """
    terms = ["1D", *(f"double({quoted(name)})" for name in (*regressors, target))]
    k = len(terms) - 1
    sums = {
        (i, j): f"sum({terms[i]} * {terms[j]})"
        for i, j in combinations_with_replacement(range(k + 1), 2)
    }
    matrix_rows = (
        ", ".join(sums[min(i, j), max(i, j)] for j in range(k + 1))
        for i in range(k + 1)
    )
    cross_products = expr(f"array({', '.join(f'array({row})' for row in matrix_rows)})")

    swept_matrix = expr(f"""
        aggregate(sequence(0, {k - 1}), _products, (m, p) ->
            CASE WHEN m[p][p] > {TOLERANCE} * _products[p][p] THEN
                transform(m, (line, i) -> transform(line, (cell, j) ->
                    CASE WHEN i = p AND j = p THEN -1 / cell
                         WHEN i = p OR j = p THEN cell / m[p][p]
                         ELSE cell - line[p] * m[p][j] / m[p][p] END))
            END)
    """)
    rss = f"_swept[{k}][{k}]"
    residual_std = expr(f"""
        sqrt(try_divide(
            if({rss} <= {TOLERANCE} * _products[{k}][{k}], 0, {rss}), n - {k}))
    """)
    t_values = expr(
        "transform(coefficients, (b, i) -> try_divide(b, residual_std * sqrt(-_swept[i][i])))"
    )
    return (
        df.dropna(subset=[*regressors, target])
        .groupBy(*by)
        .agg(count("*").alias("n"), cross_products.alias("_products"))
        .withColumn("_swept", swept_matrix)
        .withColumns(
            {
                "coefficients": expr(f"slice(_swept[{k}], 1, {k})"),
                "residual_std": residual_std,
            }
        )
        .withColumn("t_values", t_values)
        .drop("_products", "_swept")
    )


def fitted(coefficients: Column, regressors: Sequence[str]) -> Column:
    """Return each row's fitted value, given the regression ``coefficients``."""
    terms = (
        coefficients[index] * col(name)
        for index, name in enumerate(regressors, start=1)
    )
    return sum(terms, coefficients[0])
