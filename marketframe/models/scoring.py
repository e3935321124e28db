"""Batch inference with pretrained models. This module does no training."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import DoubleType

from marketframe.functions.names import quoted
from marketframe.functions.numeric import finite_or_null
from marketframe.operators.matrix import packed
from marketframe.panel import STOCKS, Panel
from marketframe.sources.schemas import BAR_VALUE_COLUMNS

# Sum each feature's weights across a model's terms; null if no term references the feature.
_WEIGHTS_SQL = """
    transform(features, feature -> aggregate(
        filter(terms, term -> term.feature = feature),
        double(NULL),
        (total, term) -> nvl(total, 0) + term.weight))
"""
_IS_VALID_MODEL_SQL = """
    forall(terms, term -> array_contains(features, term.feature) AND term.weight IS NOT NULL)
"""


def score_linear(
    df: DataFrame,
    models: DataFrame,
    features: Sequence[str] = BAR_VALUE_COLUMNS,
    *,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Add ``model_id`` and ``predictions`` by joining each series to its single row in ``models``.

    A model has an ``intercept`` and ``terms`` of (feature, weight). The prediction is null if there
    is no model, a term is not in ``features``, or a required value is missing. Terms are resolved
    once per model, so each row needs only plain arithmetic.
    """
    resolved = models.withColumn("features", lit(list(features))).select(
        *panel.by,
        "model_id",
        when(expr(_IS_VALID_MODEL_SQL), col("intercept")).alias("_intercept"),
        expr(_WEIGHTS_SQL).alias("_weights"),
    )
    terms = (
        f"nvl2(_weights[{index}], _weights[{index}] * {quoted(name)}, 0)"
        for index, name in enumerate(features)
    )
    predictions = finite_or_null(expr(" + ".join(["_intercept", *terms])))
    joined = df.join(resolved, list(panel.by), "left")
    return joined.withColumn("predictions", predictions).drop("_intercept", "_weights")


def score_returns(df: DataFrame, models: DataFrame) -> DataFrame:
    """Score a split table, returning each row's ``actual`` return and model ``predictions``."""
    actual = col("returns").alias("actual")
    return score_linear(df, models).select(
        *STOCKS.key, "model_id", actual, "predictions"
    )


def score_python_model(
    df: DataFrame,
    make_predict_fn: Callable[[], Callable[[np.ndarray], np.ndarray]],
    features: Sequence[str],
) -> DataFrame:
    """Add ``predictions`` from any Python model, in batches on the executors.

    ``make_predict_fn`` runs once per worker and returns a function that maps a matrix of
    ``features`` (with NaN for null) to one prediction per row.
    """
    predict = predict_batch_udf(
        make_predict_fn,
        return_type=DoubleType(),
        batch_size=10_000,
        input_tensor_shapes=[[len(features)]],
    )
    scored = df.withColumn("predictions", predict(packed(features)))
    return scored.withColumn("predictions", finite_or_null("predictions"))
