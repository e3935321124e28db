"""Single-pass means and co-moments for many columns over any number of rows.

Each pair of columns uses the rows where both have a value. Values are shifted by an observed value
before summing, which preserves precision and gives constant columns exactly zero variance. Moments
are stored in extended precision so that squaring a double cannot overflow.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from marketframe.functions.names import quoted
from marketframe.operators.columns import numeric_columns
from marketframe.operators.kernels import to_record_batch, to_numpy
from marketframe.operators.matrix import FeatureMatrix

ALL_ROWS = "all"

# Below this ratio of centred to raw sums of squares, cancellation makes a one-pass sum unreliable.
_CANCELLATION_THRESHOLD = 1e-5

# Rows with a value above this magnitude are squared in extended precision, which is slow.
_OVERFLOW_THRESHOLD = 1e100

# Number of buckets per subset in which partial moments are merged before they are collected.
_LANES = 16


class PairMoments(NamedTuple):
    """Counts, means, and centred sums of squares and cross products for column pairs (a, b)."""

    n: np.ndarray
    mean_a: np.ndarray
    mean_b: np.ndarray
    aa: np.ndarray
    bb: np.ndarray
    ab: np.ndarray

    def merge(self, other: PairMoments) -> PairMoments:
        """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1983)."""
        other_fraction = other.n / np.maximum(self.n + other.n, 1)
        weight = self.n * other_fraction
        delta_a = other.mean_a - self.mean_a
        delta_b = other.mean_b - self.mean_b
        return PairMoments(
            self.n + other.n,
            np.where(self.n > 0, self.mean_a + delta_a * other_fraction, other.mean_a),
            np.where(self.n > 0, self.mean_b + delta_b * other_fraction, other.mean_b),
            self.aa + other.aa + weight * delta_a * delta_a,
            self.bb + other.bb + weight * delta_b * delta_b,
            self.ab + other.ab + weight * delta_a * delta_b,
        )


_PARTIAL_MOMENTS_SCHEMA = pa.schema({"subset": pa.string(), "moments": pa.binary()})


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for a linear model: ``pairs`` holds square matrices over ``names``."""

    names: tuple[str, ...]
    pairs: PairMoments

    @property
    def n(self) -> int:
        """The largest non-null count of any column."""
        return int(self.pairs.n.max())

    @property
    def mean(self) -> np.ndarray:
        """Each column's mean, or zero if it has no values."""
        return np.diag(self.pairs.mean_a).astype(float)

    @cached_property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix, with missing values imputed as the column mean."""
        return self.products_about(self.mean)

    @property
    def std(self) -> np.ndarray:
        """The population standard deviation of each column's non-null values."""
        return np.sqrt(
            np.diag(self.pairs.aa) / np.maximum(np.diag(self.pairs.n), 1)
        ).astype(float)

    def products_about(self, centre: np.ndarray) -> np.ndarray:
        """Return mean cross products about ``centre``, imputing missing values as ``centre``."""
        n, mean_a, mean_b, _, _, ab = self.pairs
        return (ab + n * (mean_a - centre[:, None]) * (mean_b - centre)) / self.n


def preaggregate_moments(df: DataFrame, *keys: str) -> FeatureMatrix:
    """Pre-aggregate a few numeric columns in the JVM to the statistics needed for their moments.

    Rows with the same ``keys`` and null pattern are aggregated into one row holding their means,
    ``_count`` and within-group covariances ``_within``. Columns that depend only on the keys can
    then be joined to this smaller result instead of the full input.
    """
    names = numeric_columns(df)
    value_exprs = [f"double({quoted(name)})" for name in names]
    null_flags = ", ".join(f"int({value} IS NULL)" for value in value_exprs)
    may_overflow = " OR ".join(
        f"abs({value}) > {_OVERFLOW_THRESHOLD}D" for value in value_exprs
    )
    group_key = f"if({may_overflow}, string(array({', '.join(value_exprs)})), concat({null_flags}))"
    means = (f"if(min({x}) < max({x}), avg({x}), min({x}))" for x in value_exprs)
    covariances = (
        f"if(min({x}) < max({x}) AND min({y}) < max({y}), covar_pop({x}, {y}), 0)"
        for x, y in combinations_with_replacement(value_exprs, 2)
    )
    aggregated_df = df.groupBy(*keys, expr(group_key).alias("_kind")).agg(
        expr(f"array({', '.join(means)})").alias("_block0"),
        count("*").alias("_count"),
        expr(f"array({', '.join(covariances)})").alias("_within"),
    )
    return FeatureMatrix(aggregated_df, tuple(names), ("_block0",), condensed=True)


def compute_moments(
    table: DataFrame | FeatureMatrix, by: str | None = None
) -> dict[str, Moments]:
    """Compute the moments of the numeric columns for each subset of rows that has values.

    Subsets are keyed by the low-cardinality string column ``by``, or by ``ALL_ROWS`` if it is
    omitted. Each task reduces its rows to partial moments with a few matrix products, so the data
    collected to the driver does not grow with the row count.
    """
    matrix = FeatureMatrix.of(table)
    shape = len(PairMoments._fields), len(matrix.names), len(matrix.names)

    def deserialize(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[str, PairMoments]]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            stacked = np.frombuffer(row["moments"], np.longdouble).reshape(shape)
            yield row["subset"], PairMoments(*stacked)

    extra_cols = ("_count", "_within") if matrix.condensed else ()
    schema = from_arrow_schema(_PARTIAL_MOMENTS_SCHEMA)
    partials_df = (
        matrix.rows.select(by or lit(ALL_ROWS), matrix.values, *extra_cols)
        .mapInArrow(
            lambda batches: _serialize_moments(_merged(_batch_moments(batches))), schema
        )
        .withColumn("lane", spark_partition_id() % _LANES)
        .repartition("subset", "lane")
        .mapInArrow(
            lambda batches: _serialize_moments(_merged(deserialize(batches))), schema
        )
    )
    totals = _merged(deserialize(partials_df.toArrow().to_batches()))
    return {
        name: Moments(matrix.names, pairs)
        for name, pairs in totals.items()
        if pairs.n.any()
    }


def column_moments(
    a: np.ndarray, b: np.ndarray, counts: np.ndarray | None = None
) -> PairMoments:
    """Compute the moments of each column of ``a`` with the matching (or only) column of ``b``."""
    a, b = np.broadcast_arrays(a, b)
    both_valid = ~(np.isnan(a) | np.isnan(b))
    counts = np.ones(len(a)) if counts is None else counts.astype(float)
    n = counts @ both_valid
    means, deviations = [], []
    for values in (a, b):
        shift, shifted = _shift_by_first_value(values, both_valid)
        offset = counts @ shifted / np.maximum(n, 1)
        means.append(shift + offset)
        deviations.append(np.subtract(shifted, offset, out=shifted, where=both_valid))
    x, y = deviations
    sums = (counts @ (u * v) for u, v in ((x, x), (y, y), (x, y)))
    return PairMoments(n, *means, *sums)


def _merged(partials: Iterable[tuple[str, PairMoments]]) -> dict[str, PairMoments]:
    totals: dict[str, PairMoments] = {}
    for subset, moments in partials:
        totals[subset] = totals[subset].merge(moments) if subset in totals else moments
    return totals


def _serialize_moments(totals: dict[str, PairMoments]) -> Iterator[pa.RecordBatch]:
    for subset, moments in totals.items():
        stacked = np.array(moments, np.longdouble)
        yield to_record_batch(
            {"subset": [subset], "moments": [stacked.tobytes()]},
            _PARTIAL_MOMENTS_SCHEMA,
        )


def _batch_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, PairMoments]]:
    for batch in filter(len, batches):
        subsets = batch.column(0).dictionary_encode()
        matrix = to_numpy(batch.column(1))
        defaults = np.ones(len(batch)), np.zeros((len(batch), 0))
        counts, within = (
            map(to_numpy, batch.columns[2:]) if batch.columns[2:] else defaults
        )
        may_overflow = (np.abs(matrix) > _OVERFLOW_THRESHOLD).any(axis=1)
        for index, subset in enumerate(subsets.dictionary.to_pylist()):
            for dtype_mask, dtype in (
                (~may_overflow, float),
                (may_overflow, np.longdouble),
            ):
                if (mask := dtype_mask & (to_numpy(subsets.indices) == index)).any():
                    values = matrix[mask].astype(dtype, copy=False)
                    between = _matrix_moments(values, counts[mask])
                    yield subset, _add_within_group_moments(
                        between, values, counts[mask, None] * within[mask]
                    )


def _add_within_group_moments(
    between: PairMoments, means: np.ndarray, within: np.ndarray
) -> PairMoments:
    """Add the within-group moments of the pre-aggregated columns, which must come first."""
    num_agg_cols = math.isqrt(2 * within.shape[1])
    i, j = np.triu_indices(num_agg_cols)
    aa, ab = between.aa.copy(), between.ab.copy()
    aa[:num_agg_cols] += within[:, i == j].T @ ~np.isnan(means)
    ab[i, j] += within.sum(axis=0)
    ab[j, i] = ab[i, j]
    return between._replace(aa=aa, bb=aa.T, ab=ab)


def _matrix_moments(matrix: np.ndarray, counts: np.ndarray) -> PairMoments:
    """Compute the moments of all column pairs as square matrices, weighting rows by ``counts``."""
    valid = ~np.isnan(matrix)
    shift, shifted = _shift_by_first_value(matrix, valid)
    weights = valid * counts[:, None].astype(float)
    n = valid.T @ weights
    sums = shifted.T @ weights
    sum_sq = (shifted * shifted).T @ weights
    offset = sums / np.maximum(n, 1)
    mean = shift[:, None] + offset
    aa = sum_sq - sums * offset
    ab = shifted.T @ (shifted * weights) - sums * offset.T

    unstable = aa < _CANCELLATION_THRESHOLD * sum_sq
    unstable |= unstable.T
    for i in np.flatnonzero(unstable.any(axis=1)):
        col_mask = unstable[i]
        exact = column_moments(matrix[:, [i]], matrix[:, col_mask], counts)
        mean[i, col_mask], aa[i, col_mask], ab[i, col_mask] = (
            exact.mean_a,
            exact.aa,
            exact.ab,
        )
    return PairMoments(n, mean, mean.T, aa, aa.T, ab)


def _shift_by_first_value(
    matrix: np.ndarray, valid: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's first valid value and the deviations from it (zero where invalid)."""
    shift = np.nan_to_num(matrix[valid.argmax(axis=0), np.arange(matrix.shape[1])])
    return shift, np.subtract(
        matrix, shift, out=np.zeros(matrix.shape, matrix.dtype), where=valid
    )
