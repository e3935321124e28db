"""Principal component analysis (PCA) of standardised columns."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketframe.sources.frames import create_local_df
from marketframe.stats.moments import ALL_ROWS, compute_moments


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA. ``loadings`` has shape (component, feature), sorted by descending variance."""

    features: tuple[str, ...]
    means: np.ndarray
    stds: np.ndarray
    loadings: np.ndarray
    shares: np.ndarray

    def score(self, component: int) -> Column:
        """Project each row onto a component (1-based). Returns zero if it does not exist."""
        if component > len(self.shares):
            return lit(0.0)
        coefs = self.loadings[component - 1] / self.stds
        terms = zip(coefs.tolist(), self.features, self.means.tolist())
        return sum(coef * (col(name) - mean) for coef, name, mean in terms)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return ``loading`` and ``explained_share`` for each ``component`` and ``feature``."""
        rows = [
            (component, feature, loading, share)
            for component, (loadings, share) in enumerate(
                zip(self.loadings, self.shares), start=1
            )
            for feature, loading in zip(self.features, loadings)
        ]
        schema = "component INT, feature STRING, loading DOUBLE, explained_share DOUBLE"
        return create_local_df(spark, rows, schema)


def fit_pca(df: DataFrame, columns: Sequence[str]) -> PrincipalComponents:
    """Fit PCA on the correlation matrix of the non-constant columns in a single pass.

    Each component's sign is chosen so that its largest absolute loading is positive.
    """
    moments = compute_moments(df.select(*columns)).get(ALL_ROWS)
    if moments is None or not moments.std.any():
        return PrincipalComponents(
            (), np.empty(0), np.empty(0), np.empty((0, 0)), np.empty(0)
        )

    nonconstant = np.flatnonzero(moments.std)
    stds = moments.std[nonconstant]
    correlations = (
        moments.covariance[np.ix_(nonconstant, nonconstant)] / stds / stds[:, None]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(correlations.astype(float))
    loadings = eigenvectors.T[::-1]
    largest = np.take_along_axis(
        loadings, np.abs(loadings).argmax(axis=1, keepdims=True), axis=1
    )
    return PrincipalComponents(
        features=tuple(moments.names[index] for index in nonconstant),
        means=moments.mean[nonconstant],
        stds=stds * np.sqrt(moments.n / (moments.n - 1)),
        loadings=loadings * np.sign(largest),
        shares=np.maximum(eigenvalues[::-1], 0) / eigenvalues.sum(),
    )
