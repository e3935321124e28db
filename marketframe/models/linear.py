"""Explainable linear models for DataFrames with a ``split`` column."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from marketframe.functions.aggregates import rmse
from marketframe.functions.names import quoted
from marketframe.panel import STOCKS, Panel
from marketframe.sources.frames import create_local_df
from marketframe.stats.least_squares import fitted, least_squares
from marketframe.stats.moments import Moments
from marketframe.storage import Database

RIDGE_PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0)

_MODEL_SCHEMA = """
    target STRING, penalty DOUBLE, intercept DOUBLE,
    features ARRAY<STRING>, means ARRAY<DOUBLE>, stds ARRAY<DOUBLE>, weights ARRAY<DOUBLE>
"""


@dataclass(frozen=True)
class RidgeModel:
    """A ridge regression with ``weights`` on features standardised by ``means`` and ``stds``."""

    target: str
    penalty: float
    intercept: float
    features: list[str]
    means: list[float]
    stds: list[float]
    weights: list[float]

    @property
    def slopes(self) -> list[float]:
        """The coefficients in the original feature units; zero for constant features."""
        return [
            weight / std if std else 0.0 for weight, std in zip(self.weights, self.stds)
        ]

    def sql(self) -> str:
        """Return the prediction as a SQL expression. Null features are imputed with their mean."""
        terms = (
            f"nvl({slope!r}D * ({quoted(name)} - {mean!r}D), 0)"
            for slope, name, mean in zip(self.slopes, self.features, self.means)
            if slope
        )
        return " + ".join([f"{self.intercept!r}D", *terms])

    def rmse(self, moments: Moments | None) -> float | None:
        """Compute the RMSE from a dataset's ``moments``, or return ``None`` if there are none."""
        if moments is None:
            return None
        centres = dict(zip(self.features, self.means)) | {self.target: self.intercept}
        coefs = dict(zip(self.features, self.slopes)) | {self.target: -1.0}
        products = moments.products_about(
            np.array([centres.get(name, 0.0) for name in moments.names])
        )
        contrast = np.array([coefs.get(name, 0.0) for name in moments.names])
        return float(np.sqrt(max(contrast @ products @ contrast, 0.0)))

    def save(self, database: Database, table: str) -> None:
        """Save the model as a single-row table. Raises ``ValueError`` on non-finite parameters."""
        if not np.isfinite(
            [self.intercept, *self.means, *self.stds, *self.weights]
        ).all():
            raise ValueError(f"the model for {table} overflowed")
        model_df = create_local_df(database.spark, [astuple(self)], _MODEL_SCHEMA)
        database.save(
            table, model_df, "Ridge regression: weights on standardised features."
        )

    @classmethod
    def load(cls, database: Database, table: str) -> "RidgeModel":
        """Load a model written by ``save``."""
        return cls(*database.versioned(table).read().first())


def fit_ridge(
    train: Moments, target: str, penalty: float, features: Sequence[str] | None = None
) -> RidgeModel:
    """Minimise the mean squared error plus ``penalty`` times the sum of squared weights.

    Fitting and evaluation need only the moments, so the data is scanned once however many penalties
    are tried. The intercept is not penalised. ``features`` defaults to all non-target columns.
    """
    y = train.names.index(target)
    x = [train.names.index(name) for name in features or train.names if name != target]
    scales = np.where(train.std[x] > 0, train.std[x], 1.0)
    scaled_cov = train.covariance[x] / scales[:, None]
    correlations = (scaled_cov[:, x] / scales).astype(float)
    target_cov = scaled_cov[:, y].astype(float)
    weights = np.linalg.solve(correlations + penalty * np.eye(len(x)), target_cov)
    return RidgeModel(
        target=target,
        penalty=float(penalty),
        intercept=float(train.mean[y]),
        features=[train.names[index] for index in x],
        means=train.mean[x].tolist(),
        stds=train.std[x].tolist(),
        weights=weights.tolist(),
    )


def compare_pooled_vs_single(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    *,
    min_train: int = 50,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Compare each series' validation RMSE under a per-series fit and a pooled fit.

    ``df`` is read three times, so materialize it first.
    """
    train = df.where("split = 'train'")
    pooled_coefs = (
        least_squares(train, target, features).select("coefficients").scalar()
    )
    series_fits = least_squares(train, target, features, panel.by).where(
        col("n") >= min_train
    )
    return (
        df.where("split = 'val'")
        .join(
            series_fits.select(*panel.by, col("n").alias("n_train"), "coefficients"),
            list(panel.by),
        )
        .withColumn("pooled", pooled_coefs)
        .groupBy(*panel.by, "n_train")
        .agg(
            count("*").alias("n_val"),
            rmse(fitted(col("coefficients"), features), target).alias("own_rmse"),
            rmse(fitted(col("pooled"), features), target).alias("pooled_rmse"),
        )
    )
