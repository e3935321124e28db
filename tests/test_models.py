"""Tests for pooled models and model search, using NumPy references and synthetic data."""

import shutil

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from marketframe.models.components import fit_pca
from marketframe.models.direction import (
    fit_direction,
    label_direction,
    predict_direction,
)
from marketframe.models.linear import fit_ridge
from marketframe.models.regimes import assign_regimes
from marketframe.models.scoring import score_python_model
from marketframe.models.search import SearchSpace, explain, search_models
from marketframe.operators.datasets import POOLED_FEATURES
from marketframe.operators.windows import first_rows
from marketframe.sources.frames import ingest_frame, create_local_df
from marketframe.stats.moments import ALL_ROWS, compute_moments
from tests.support import assert_same_rows, make_series_df, collect_column

FEATURES = list(POOLED_FEATURES)
SCORE_COLUMNS = ["pc1", "pc2", "pc3"]


def rmse(predicted, actual):
    return np.sqrt(np.mean(np.square(np.asarray(predicted - actual))))


def fit_reference_pca(pdf):
    eigenvalues, eigenvectors = np.linalg.eig(pdf[[*FEATURES, "target"]].corr())
    order = np.argsort(-eigenvalues)
    components = [
        vector * np.sign(vector[np.abs(vector).argmax()])
        for vector in eigenvectors.T[order]
    ]
    return eigenvalues[order] / eigenvalues.sum(), np.array(components)


def test_regimes_do_not_depend_on_partitioning(spark):
    points = np.random.default_rng(0).normal(size=(3000, 3))
    df = ingest_frame(spark, pd.DataFrame(points, columns=SCORE_COLUMNS))
    single_partition_df, multi_partition_df = (
        assign_regimes(df.repartition(n), SCORE_COLUMNS) for n in (1, 7)
    )
    assert_same_rows(single_partition_df, multi_partition_df)


@pytest.mark.parametrize(
    ("values", "regimes"),
    [
        ([0.001, 0.002, 0.003], [0, 1, 2]),
        ([0.1] * 3 + [5.0], [0, 0, 0, 1]),
        ([0.3], [0]),
    ],
)
def test_regime_count_is_limited_by_distinct_points(spark, values, regimes):
    df = create_local_df(spark, [(value,) for value in values], "x DOUBLE")
    assert [
        row.regime for row in sorted(assign_regimes(df, ["x"]).collect())
    ] == regimes


def test_ridge_and_pca_ignore_constant_columns(spark):
    pdf = pd.DataFrame({"x": np.arange(30.0), "fixed": 0.1, "y": np.arange(30.0) ** 2})
    df = ingest_frame(spark, pdf).repartition(4)
    assert fit_ridge(compute_moments(df)[ALL_ROWS], "y", 0.1).weights[1] == 0
    assert fit_pca(df, df.columns).features == ("x", "y")


def test_direction_predictions_are_null_for_single_class_data(spark):
    labelled_df = label_direction(
        create_local_df(spark, [(1.0, 0.1), (2.0, 0.2)], "x DOUBLE, target DOUBLE")
    )
    scored_df = predict_direction(labelled_df, fit_direction(labelled_df, ["x"]))
    assert set(scored_df.select("probability", "predicted").collect()) == {(None, None)}


@pytest.mark.parametrize(
    ("family", "shape"), [("ridge", np.positive), ("tree", np.sign)]
)
def test_search_selects_data_generating_model_family(spark, family, shape):
    x, other, noise = np.random.default_rng(0).normal(size=(3, 3000))
    split = np.repeat(["train", "val", "test"], 1000)
    # The test split has an outlying target, so any leakage would inflate the validation error.
    y = np.where(split == "test", 100, shape(x) + 0.1 * noise)
    other[other > 1] = np.nan
    df = ingest_frame(
        spark, pd.DataFrame({"x": x, "other": other, "y": y, "split": split})
    )
    search_space = SearchSpace(
        penalties=(0.001, 10), trees=[("tree", {"maxDepth": 2, "maxBins": 200})]
    )

    trials = search_models(df, "y", search_space)
    assert trials[0].family == family
    assert trials[0].val_rmse < 0.2
    for trial in trials:
        scored_df = trial.model.transform(df.where("split = 'val'")).select(
            "predictions", "y"
        )
        assert rmse(*np.array(scored_df.collect()).T) == pytest.approx(trial.val_rmse)


def test_tree_ranks_uncorrelated_nonlinear_feature_first(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=3000)
    noisy_features = {
        f"decoy{n}": np.abs(x) + rng.normal(0, 3, 3000) for n in range(15)
    }
    pdf = pd.DataFrame(
        {**noisy_features, "x": x, "y": np.abs(x), "split": ["train", "val"] * 1500}
    )
    search_space = SearchSpace(penalties=(0.01,), trees=[("tree", {"maxDepth": 4})])
    tree_trial, ridge_trial = search_models(ingest_frame(spark, pdf), "y", search_space)
    assert (
        tree_trial.family == "tree"
        and explain(spark, tree_trial.model).first().feature == "x"
    )
    assert explain(spark, ridge_trial.ridge).collect()[-1].feature == "x"


def test_python_model_scores_first_rows_of_each_series(spark):
    def load_model():
        return lambda matrix: 2 * matrix[:, 0]

    df = first_rows(make_series_df(spark, "close", A=[1.0, None, 3.0, 4.0], B=[5.0]), 3)
    assert collect_column(
        score_python_model(df, load_model, ["close"]), "predictions"
    ) == [2, None, 6, 10]
