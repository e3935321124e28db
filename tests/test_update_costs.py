"""Tests for the shuffle and storage costs of upserts, using synthetic data."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from marketframe.operators.resample import downsample
from marketframe.sources.frames import create_local_df
from marketframe.sources.schemas import BAR_VALUE_COLUMNS
from marketframe.storage import UpsertTable, keyed
from tests.support import make_series_df, collect_column


@pytest.fixture
def table(spark, tmp_path):
    return UpsertTable(spark, str(tmp_path), ["symbol", "date"], time="date")


@pytest.mark.parametrize(("day", "kept", "merged"), [(1, 20, 0), (10, 25, 30)])
def test_fully_overwritten_months_are_not_merged_on_read(
    spark, table, day, kept, merged
):
    start_date = date(2020, 2, day)
    table.upsert(make_series_df(spark, "close", A=[1] * 100))
    updates_df = make_series_df(spark, "close", A=[2] * 100).where(
        col("date") >= start_date
    )
    table.upsert(updates_df, whole_from=start_date)
    assert table.divide()[1].count() == merged
    assert collect_column(table.read(), "close") == [1] * kept + [2] * (100 - kept)
    outcomes = collect_column(table.read_with_outcome(since=1), "outcome")
    assert outcomes == ["unchanged"] * kept + ["updated"] * (100 - kept)


@pytest.mark.parametrize("broadcast_keys", [1000, 0])
def test_weekly_downsampling_of_stored_bars_shuffles_once(
    spark, table, monkeypatch, capsys, broadcast_keys
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 50)
    symbols = [f"S{i}" for i in range(40)]
    for closes in ([1] * 40, [2] * 5):
        bars_df = make_series_df(spark, "close", **dict.fromkeys(symbols, closes))
        table.upsert(
            bars_df.withColumns(dict.fromkeys(BAR_VALUE_COLUMNS, col("close")))
        )
    symbol_months = [
        (symbol, date(2020, 1 + i % 2, 1), i) for i, symbol in enumerate(symbols)
    ]
    daily_df = table.read_cells(
        create_local_df(spark, symbol_months, "symbol STRING, month DATE, mark INT")
    )
    assert sorted(daily_df.select("symbol", "month", "mark").collect()) == sorted(
        symbol_months * 20
    )

    weekly_df = downsample(daily_df, ("week",)).withColumnRenamed(
        "period_start", "date"
    )
    assert collect_column(weekly_df.where("symbol = 'S0'"), "close") == [2, 1, 1, 1]
    weekly_df.explain()
    plan_above_scan = capsys.readouterr().out.split("FileScan")[0]
    assert plan_above_scan.count("Exchange hashpartitioning") == 1


def test_upsert_writes_without_repartitioning(spark, table):
    df = make_series_df(spark, "close", A=[1] * 20).repartition(4)
    assert len(table.upsert(df).inputFiles()) == 4
    table.upsert(df)
    table.compact()
    assert len(table.candidates().inputFiles()) == 1
