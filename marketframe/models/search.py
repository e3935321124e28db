"""Search model families and hyperparameters, selecting by error on the validation split.

MLlib's built-in tuners use random folds, which would leak future data into training.
"""

import json
import math
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from marketframe.functions.aggregates import rmse
from marketframe.functions.names import quoted
from marketframe.models.linear import RidgeModel, fit_ridge
from marketframe.models.trees import (
    DEFAULT_SETTINGS,
    Settings,
    TreeEnsemble,
    mean_imputation_sql,
    fit_trees,
)
from marketframe.operators.matrix import FeatureMatrix
from marketframe.sources.frames import create_local_df
from marketframe.stats.moments import compute_moments
from marketframe.storage import materialize, release

TREE_FAMILIES = {
    "tree": DecisionTreeRegressor,
    "forest": RandomForestRegressor,
    "boosting": GBTRegressor,
}

_IMPUTED_PREFIX = "_filled_"


@dataclass(frozen=True)
class SearchSpace:
    """Hyperparameter grid. Daily returns are mostly noise, so defaults are strongly regularised.

    Every trial uses all features. ``trees`` lists (family, settings) pairs with MLlib parameter
    names, which are trained together. Any with a setting outside ``trees.DEFAULT_SETTINGS`` fall
    back to MLlib estimators, ``parallel_fits`` at a time, each with its own cache of binned rows.
    """

    penalties: Sequence[float] = (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)
    trees: Sequence[tuple[str, Settings]] = (
        ("tree", {"maxDepth": 2, "minInstancesPerNode": 200}),
        ("tree", {"maxDepth": 4, "minInstancesPerNode": 200}),
        ("forest", {"numTrees": 10, "maxDepth": 4, "minInstancesPerNode": 200}),
        ("boosting", {"maxIter": 5, "maxDepth": 2, "minInstancesPerNode": 200}),
    )
    parallel_fits: int = 1


DEFAULT_SPACE = SearchSpace()


@dataclass(frozen=True)
class Trial:
    """A fitted pipeline that adds ``predictions``, and its RMSE if there were validation rows."""

    family: str
    settings: str
    val_rmse: float | None
    model: PipelineModel
    ridge: RidgeModel | None = None


def search_models(
    df: DataFrame,
    target: str,
    space: SearchSpace = DEFAULT_SPACE,
    *,
    matrix: FeatureMatrix | None = None,
    daily: DataFrame | None = None,
) -> list[Trial]:
    """Regress ``target`` on the other numeric columns and return the trials, best first.

    Missing features are imputed with their training mean, and test rows are never used. Returns an
    empty list if there are no training rows. ``matrix`` optionally provides the labelled rows in
    compact form, and ``daily`` one row per ``date`` with the features that depend only on the date.
    """
    train_val = df.where(isnotnull(target) & (col("split") != "test"))
    split_moments = compute_moments(matrix or train_val, "split")
    if "train" not in split_moments:
        return []

    trials = []
    for penalty in space.penalties:
        ridge = fit_ridge(split_moments["train"], target, penalty)
        stage = SQLTransformer(
            statement=f"SELECT *, {ridge.sql()} AS predictions FROM __THIS__"
        )
        settings, error = json.dumps({"penalty": penalty}), ridge.rmse(
            split_moments.get("val")
        )
        trials.append(Trial("ridge", settings, error, PipelineModel([stage]), ridge))

    means = dict(
        zip(split_moments["train"].names, split_moments["train"].mean.tolist())
    )
    del means[target]
    if space.trees:
        trials += _run_tree_trials(train_val, target, means, space, daily)
    return sorted(
        trials, key=lambda trial: (math.isnan(error := trial.val_rmse or 0.0), error)
    )


def explain(spark: SparkSession, model: RidgeModel | PipelineModel | None) -> DataFrame:
    """Rank all features of a trial's model by normalised ``importance``.

    Importance is the split gain for tree models. For ridge regression it is the absolute value of
    the signed ``weight``: the change in prediction per standard deviation of the feature.
    """
    names, weights, importances = [], [], []
    if isinstance(model, RidgeModel):
        names, weights, importances = (
            model.features,
            model.weights,
            list(map(abs, model.weights)),
        )
    elif model and isinstance(model.stages[-1], TreeEnsemble):
        gains = model.stages[-1].getOrDefault("importances")
        names, weights, importances = (
            list(gains),
            [None] * len(gains),
            list(gains.values()),
        )
    elif model:
        _, assembler, tree_model = model.stages
        names = [
            name.removeprefix(_IMPUTED_PREFIX) for name in assembler.getInputCols()
        ]
        weights, importances = [None] * len(
            names
        ), tree_model.featureImportances.toArray().tolist()
    ranked = sorted(zip(names, weights, importances), key=lambda row: (-row[2], row[0]))
    rows = [
        (rank, name, weight, importance / (sum(importances) or 1))
        for rank, (name, weight, importance) in enumerate(ranked, start=1)
    ]
    return create_local_df(
        spark, rows, "place INT, feature STRING, weight DOUBLE, importance DOUBLE"
    )


def leaderboard(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return the trials as a DataFrame, with their 1-based rank in ``place``."""
    rows = [
        (rank, trial.family, trial.settings, trial.val_rmse)
        for rank, trial in enumerate(trials, start=1)
    ]
    return create_local_df(
        spark, rows, "place INT, family STRING, settings STRING, val_rmse DOUBLE"
    )


def _run_tree_trials(
    df: DataFrame,
    target: str,
    means: Mapping[str, float],
    space: SearchSpace,
    daily: DataFrame | None,
) -> list[Trial]:
    """Fit the tree models, then evaluate them all in one pass over the validation split."""
    train, validation = (df.where(col("split") == split) for split in ("train", "val"))
    native_specs, mllib_specs, models = [], [], []
    for family, settings in space.trees:
        is_native = settings.keys() <= DEFAULT_SETTINGS[family].keys()
        (native_specs if is_native else mllib_specs).append((family, settings))
    if native_specs:
        models += [
            PipelineModel([ensemble])
            for ensemble in fit_trees(train, target, means, native_specs, daily)
        ]
    if mllib_specs:
        models += _fit_mllib_models(
            train, target, means, mllib_specs, space.parallel_fits
        )

    prediction_cols = [f"_trial{index}" for index in range(len(models))]
    columns = validation.columns
    for name, model in zip(prediction_cols, models):
        columns = [*columns, name]
        scored = model.transform(validation).withColumnRenamed("predictions", name)
        validation = scored.select(*map(quoted, columns))
    errors = validation.agg(*(rmse(name, target) for name in prediction_cols)).first()
    return [
        Trial(family, json.dumps(dict(settings)), error, model)
        for (family, settings), error, model in zip(
            [*native_specs, *mllib_specs], errors, models
        )
    ]


def _fit_mllib_models(
    train: DataFrame,
    target: str,
    means: Mapping[str, float],
    tree_specs: Sequence[tuple[str, Settings]],
    parallel_fits: int,
) -> list[PipelineModel]:
    """Materialize the full feature vectors once, then fit the MLlib estimators on them."""
    imputed_exprs = {
        f"{_IMPUTED_PREFIX}{name}": mean_imputation_sql(name, means) for name in means
    }
    columns = ", ".join(
        f"{sql} AS {quoted(name)}" for name, sql in imputed_exprs.items()
    )
    preprocessing = [
        SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
        VectorAssembler(inputCols=list(imputed_exprs), outputCol="_features"),
    ]
    common_params = {
        "featuresCol": "_features",
        "labelCol": target,
        "predictionCol": "predictions",
    }
    estimators = [
        TREE_FAMILIES[family](**{"seed": 0, **settings, **common_params})
        for family, settings in tree_specs
    ]

    vectors = materialize(
        PipelineModel(preprocessing).transform(train).select("_features", target)
    )
    inherit_job_group = inheritable_thread_target(train.sparkSession)
    with ThreadPoolExecutor(parallel_fits) as pool:
        futures = [
            pool.submit(inherit_job_group(estimator.fit), vectors)
            for estimator in estimators
        ]
    release(vectors)
    return [PipelineModel([*preprocessing, future.result()]) for future in futures]
