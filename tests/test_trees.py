"""Tests for histogram-based tree models, compared with MLlib on the same synthetic data."""

import numpy as np
import pandas as pd
import pytest

from marketframe.models.search import SearchSpace, explain, search_models
from marketframe.models.trees import fit_trees
from marketframe.sources.frames import ingest_frame
from tests.support import assert_same_rows, weekdays


@pytest.fixture(scope="module")
def rows(spark):
    """Return synthetic data for 20 stocks over 150 days; ``rate`` and ``idle`` vary only by date."""
    rng = np.random.default_rng(0)
    daily_pdf = pd.DataFrame(rng.normal(size=(150, 2)), columns=["rate", "idle"])
    daily_pdf = daily_pdf.assign(
        date=weekdays(150), split=["train"] * 100 + ["val"] * 50
    )
    pdf = daily_pdf.loc[daily_pdf.index.repeat(20)].reset_index(drop=True)
    pdf["x"], noise = rng.normal(size=(2, 3000))
    pdf["y"] = 2 * pdf.rate.abs() + (pdf.x > 0) + 0.1 * noise
    pdf.loc[pdf.x > 2, "x"] = pdf.loc[pdf.rate > 2, "rate"] = np.nan
    return ingest_frame(spark, pdf)


@pytest.fixture
def daily(rows):
    return rows.select("date", "rate", "idle").distinct()


@pytest.mark.parametrize(
    ("family", "settings"),
    [
        ("tree", {"maxDepth": 3, "minInstancesPerNode": 100}),
        ("boosting", {"maxIter": 3, "maxDepth": 2, "minInstancesPerNode": 100}),
    ],
)
def test_trees_fit_on_daily_aggregates_match_mllib(
    spark, rows, daily, family, settings
):
    search_space = SearchSpace(
        (), [(family, settings), (family, {**settings, "minInfoGain": 0.0})]
    )
    trial_a, trial_b = search_models(rows, "y", search_space, daily=daily)
    assert {len(trial_a.model.stages), len(trial_b.model.stages)} == {1, 3}
    assert trial_a.val_rmse == pytest.approx(trial_b.val_rmse, rel=1e-9)
    assert_same_rows(explain(spark, trial_a.model), explain(spark, trial_b.model))


def test_forest_learns_daily_features_from_separate_table(rows, daily):
    train_df = rows.where("split = 'train'").select("date", "x", "y")
    fit_args = (
        "y",
        dict.fromkeys(["x", "rate", "idle"], 0.0),
        [("forest", {"maxDepth": 3})],
        daily,
    )
    (model,), (multi_partition_model,) = (
        fit_trees(train_df.repartition(n), *fit_args) for n in (1, 5)
    )
    assert_same_rows(model.transform(rows), multi_partition_model.transform(rows))
    importances = model.getOrDefault("importances")
    assert importances["rate"] > 2 * importances["idle"]
    val_pdf = model.transform(rows.where("split = 'val'")).toPandas()
    assert (val_pdf.predictions - val_pdf.y).std() < 0.8 * val_pdf.y.std()
