"""Tests that training rows are converted and binned once, although deeper trees need more passes."""

from marketframe.models.trees import fit_trees


def test_raw_rows_are_sent_to_python_once_regardless_of_tree_depth(spark, monkeypatch):
    train_df = spark.range(5000, numPartitions=2).selectExpr(
        "double(id) AS x", "sin(id / 300) AS y"
    )
    rows_received = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(train_df).mapInArrow

    def count_rows(batches):
        for batch in batches:
            rows_received.add(len(batch))
            yield batch

    def counting_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(count_rows(batches)), schema
        )

    monkeypatch.setattr(type(train_df), "mapInArrow", counting_map_in_arrow)
    trials = [("tree", {"maxDepth": 4, "maxBins": max_bins}) for max_bins in (32, 300)]
    for model in fit_trees(train_df, "y", {"x": 0.0}, trials):
        leaves = model.transform(train_df).groupBy("predictions").avg("y").collect()
        assert len(leaves) > 8
        assert all(abs(prediction - mean) < 1e-9 for prediction, mean in leaves)
    assert 5000 <= rows_received.value < 5100
