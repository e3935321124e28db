"""Tests that per-symbol jobs scale their partition count with input size, with the same results."""

from pathlib import Path

import pytest

from marketframe.cli import discover_jobs
from marketframe.sources import prices
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "job",
    [
        "changepoint_trend_forecast",
        "component_autocorrelation",
        "retraining_backtest",
        "rolling_correlation",
    ],
)
def test_partition_count_scales_with_input_size(spark, awkward, monkeypatch, job):
    expected_df = discover_jobs()[job](spark, awkward.path)
    num_partitions = spark.sparkContext.defaultParallelism + 9
    input_bytes = Path(awkward.path, "price_bars.parquet").stat().st_size
    monkeypatch.setattr(prices, "BYTES_PER_TASK", input_bytes // num_partitions)
    result_df = discover_jobs()[job](spark, awkward.path)
    assert result_df.rdd.getNumPartitions() == num_partitions
    assert_same_rows(result_df, expected_df)
