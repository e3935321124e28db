"""Predict whether a return is positive, which can be easier than predicting its magnitude."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

# Clip probabilities: an outlier can round to exactly 0 or 1, which makes the log loss infinite.
_MIN_PROBABILITY = 1e-15


def label_direction(df: DataFrame, target: str = "target") -> DataFrame:
    """Add ``label``: 1 where ``target`` is positive, else 0."""
    return df.withColumn("label", (col(target) > 0).cast("int"))


def fit_direction(train: DataFrame, features: Sequence[str]) -> PipelineModel | None:
    """Fit a logistic regression on ``label``, or return ``None`` if either class is missing."""
    min_label, max_label = train.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return None
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    classifier = LogisticRegression(
        featuresCol="_features",
        probabilityCol="_probabilities",
        rawPredictionCol="",
        predictionCol="",
    )
    return PipelineModel([assembler, classifier.fit(assembler.transform(train))])


def predict_direction(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the positive-class ``probability`` and ``predicted`` label, both null without a model."""
    if model is None:
        scored = df.withColumn("probability", lit(None).cast("double"))
    else:
        positive_prob = vector_to_array(col("_probabilities"))[1]
        epsilon = lit(_MIN_PROBABILITY)
        clipped = least(greatest(positive_prob, epsilon), 1 - epsilon)
        scored = model.transform(df).select(*df.columns, clipped.alias("probability"))
    return scored.withColumn("predicted", (col("probability") >= 0.5).cast("int"))
