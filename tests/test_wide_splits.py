"""Tests for the storage cost of the wide feature table's splits, using synthetic data."""

from datetime import date, datetime, time
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from marketframe.operators.datasets import MarketContext, build_lagged_feature_splits
from marketframe.operators.splits import SPLITS
from marketframe.sources.frames import create_local_df
from marketframe.sources.schemas import BAR_VALUE_COLUMNS, RELEASES_SCHEMA
from tests.support import make_series_df, weekdays


def test_market_context_values_are_stored_contiguously_by_date(spark, database):
    def make_bars_df(symbols):
        closes_df = make_series_df(
            spark, "close", **dict.fromkeys(symbols, range(1, 41))
        )
        return closes_df.withColumns(dict.fromkeys(BAR_VALUE_COLUMNS, col("close")))

    indexed_days = enumerate(weekdays(40))
    releases = [
        ("M", datetime.combine(day, time()), date(2020, 1, 1), i)
        for i, day in indexed_days
    ]
    context = MarketContext(
        create_local_df(spark, releases, RELEASES_SCHEMA),
        make_bars_df("P"),
        ["M"],
        ["P"],
    )
    features_df = build_lagged_feature_splits(
        make_bars_df(f"S{i}" for i in range(50)), context
    )
    assert (
        database.save_parts(
            "wide", features_df, "split", dict.fromkeys(SPLITS, "")
        ).count()
        == 2000
    )

    files = list(Path(database.path("wide").removeprefix("file:")).rglob("*.parquet"))
    values_per_file = [
        pq.read_table(file)["value_m"].drop_null().to_pylist() for file in files
    ]
    assert values_per_file and all(
        values == sorted(values) for values in values_per_file
    )
