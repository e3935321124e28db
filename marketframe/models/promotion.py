"""Evaluate every saved model on its stock's validation set and select the models to promote.

Model counts can be heavily skewed towards one stock, so models are partitioned into blocks of ids.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    least,
    when,
)

from marketframe.functions.aggregates import error_metrics, smape
from marketframe.models.scoring import score_linear
from marketframe.panel import STOCKS

IDS_PER_BLOCK = 4096

_BLOCK_KEYS = ["symbol", "block"]


def validate_models(
    models: DataFrame,
    train: DataFrame,
    val: DataFrame,
    ids_per_block: int = IDS_PER_BLOCK,
) -> DataFrame:
    """Compute each model's errors on the ``n`` validation rows with a prediction and ``returns``.

    ``baseline_smape`` is the SMAPE of predicting the stock's mean training return on the same rows.
    """
    models = models.withColumn("block", _block(ids_per_block))
    train_means = train.groupBy("symbol").agg(avg("returns").alias("train_mean"))
    blocks = models.select(*_BLOCK_KEYS).distinct().join(train_means, "symbol", "left")
    replicated_val = blocks.join(
        val.where("returns IS NOT NULL"), "symbol", "left"
    ).repartition(*_BLOCK_KEYS)
    actual = when(isnotnull("predictions"), col("returns"))
    return (
        score_linear(replicated_val, models, panel=STOCKS.per("block"))
        .groupBy("model_id", "symbol")
        .agg(
            count(actual).alias("n"),
            *error_metrics("predictions", actual),
            smape("train_mean", actual).alias("baseline_smape"),
        )
    )


def mark_promotions(
    metrics: DataFrame, ids_per_block: int = IDS_PER_BLOCK
) -> DataFrame:
    """Add the ``best_yet`` and ``promoted`` flags.

    A model is ``best_yet`` if its SMAPE is lower than that of all earlier models for its stock. The
    latest such model is promoted if it also beats the baseline. Scores are rounded to nine decimal
    places for comparison. ``metrics`` is read twice, so materialize it first.
    """
    score = col("score")
    scored = metrics.withColumns(
        {"block": _block(ids_per_block), "score": F.round("smape", 9)}
    )
    block_window = Window.partitionBy("symbol").orderBy("block")
    block_stats = (
        scored.groupBy(*_BLOCK_KEYS)
        .agg(F.min(score).alias("score"))
        .select(
            *_BLOCK_KEYS,
            F.min(score).over(_before(block_window)).alias("best_before"),
            F.min(score).over(Window.partitionBy("symbol")).alias("best_ever"),
        )
    )
    prior_min_in_block = F.min(score).over(
        _before(Window.partitionBy(*_BLOCK_KEYS).orderBy("model_id"))
    )
    is_best_yet = coalesce(
        score < least("best_before", prior_min_in_block), score.isNotNull()
    )
    is_promotable = (score == col("best_ever")) & (score < F.round("baseline_smape", 9))
    return (
        scored.join(block_stats, _BLOCK_KEYS)
        .withColumn("best_yet", is_best_yet)
        .withColumn("promoted", col("best_yet") & is_promotable.eqNullSafe(True))
        .select(*metrics.columns, "best_yet", "promoted")
    )


def _block(ids_per_block: int) -> Column:
    return expr(f"model_id div {ids_per_block:d}")


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
