"""Tests for saving and reloading the best tree model, using synthetic data."""

from marketframe.models.search import SearchSpace, explain, search_models
from tests.support import assert_same_rows


def test_reloaded_model_predicts_and_explains_without_feature_vectors(spark, database):
    df = spark.range(200).selectExpr(
        "id % 7 AS x", "id % 3 AS idle", "if(x > 3, 1D, 0D) AS y", "'train' AS split"
    )
    (trial,) = search_models(df, "y", SearchSpace((), [("tree", {"maxDepth": 2})]))
    database.save_model("winner", trial.model)
    loaded_model = database.load_model("winner")
    assert explain(spark, loaded_model).collect() == [
        (1, "x", None, 1),
        (2, "idle", None, 0),
    ]
    assert_same_rows(loaded_model.transform(df), df.selectExpr("*", "y AS predictions"))
