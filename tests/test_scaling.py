"""Tests that query plans stay scalable and that large-data code paths give the same results."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, when

from marketframe.cli import discover_jobs
from marketframe.operators.events import label_earnings_days
from marketframe.operators.macro import attach_macro, attach_regional
from marketframe.operators.peers import competitor_returns
from marketframe.operators.shards import assign_shards
from marketframe.sources.frames import create_local_df
from marketframe.sources.prices import (
    read_bars,
    read_closes,
    read_returns,
    read_trading_days,
)
from marketframe.sources.records import read_events
from marketframe.sources.schemas import RELEASES_SCHEMA
from marketframe.sources.tables import read_table
from marketframe.stats.pairs import screen_pairs
from tests.awkward import DAYS
from tests.support import assert_same_rows, make_series_df, collect_column


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def instruments(spark, awkward):
    return read_table(spark, awkward.path, "instruments")


@pytest.mark.parametrize(
    "job",
    [
        "adf_test",
        "arima_forecast",
        "component_autocorrelation",
        "distribution_moments",
        "downsample_bars",
        "horizon_target",
        "period_stats",
        "retraining_backtest",
        "return_histogram",
        "rolling_stats",
        "split_drift",
    ],
)
def test_per_symbol_jobs_shuffle_once_after_deduplication(spark, awkward, plan_of, job):
    plan = plan_of(discover_jobs()[job](spark, awkward.path))
    shuffles = [
        re.sub(r"#\d+", "", keys) for keys in re.findall(r"Exchange (.*?), \d+\)", plan)
    ]
    assert shuffles == ["hashpartitioning(symbol", "hashpartitioning(symbol, date"]


def test_downloads_are_partially_deduplicated_before_first_shuffle(
    spark, awkward, plan_of
):
    plan = plan_of(read_bars(spark, awkward.path))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_scan_prunes_columns_and_pushes_down_start_date(spark, awkward, plan_of):
    plan = plan_of(
        read_returns(spark, awkward.path, start=date(2023, 1, 1)), "formatted"
    )
    assert (
        "struct<symbol:string,ts:timestamp,tz:string,close:double,fetch_id:bigint>"
        in plan
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts,", plan)


def test_wide_rows_are_never_shuffled(spark, awkward, plan_of):
    plan = plan_of(discover_jobs()["curate_feature_table"](spark, awkward.path))
    assert (
        plan.split("Exchange")[0].count("BroadcastHashJoin") == plan.count("Join") == 2
    )


def test_far_future_release_does_not_inflate_daily_lookup_table(spark, plan_of):
    rows = [
        ("M", datetime(year, 1, 7), date(2020, 1, 1), year) for year in (2020, 9999)
    ]
    closes_df = make_series_df(spark, "close", A=[1, 2, 3])
    result_df = attach_macro(
        closes_df, create_local_df(spark, rows, RELEASES_SCHEMA), ["M"]
    )
    assert re.search(r"BroadcastHashJoin.*_day", plan_of(result_df))
    assert collect_column(result_df, "value_m") == [None, 2020, 2020]


def test_only_large_groups_are_sharded(spark):
    group_key = when(col("id") < 1000, -1).otherwise(col("id") % 100)
    members_df = spark.range(3000).select(
        col("id").cast("string").alias("symbol"), group_key.alias("g")
    )
    shard_sizes = (
        assign_shards(members_df, "g", size=100)
        .groupBy("g", "shard")
        .count()
        .toPandas()
    )
    assert shard_sizes["count"].sum() == 3000
    assert shard_sizes["count"].max() < 150
    assert shard_sizes.g.value_counts().to_dict() == {
        -1: 10,
        **dict.fromkeys(range(100), 1),
    }


def test_sharding_preserves_regional_values(spark, awkward, instruments):
    releases_df = read_table(spark, awkward.path, "regional_releases")
    trading_days_df = read_trading_days(spark, awkward.path)
    result_df = attach_regional(
        trading_days_df, instruments, releases_df, stocks_per_shard=2
    )
    assert_same_rows(result_df, awkward.expected("attach_regional_asof"))


def test_sharding_preserves_competitor_returns(spark, awkward, instruments):
    returns_df = read_returns(spark, awkward.path).drop("close")
    result_df = competitor_returns(
        returns_df, instruments, DAYS[-1], stocks_per_shard=2
    )
    assert_same_rows(result_df, awkward.expected("industry_peer_returns"))


def test_competitor_returns_keep_precision_with_extreme_outlier(spark):
    returns_df = make_series_df(spark, "returns", A=[1e15], B=[0.01], C=[0.02])
    industry_df = create_local_df(
        spark, [(symbol, 1) for symbol in "ABC"], "symbol STRING, industry_id INT"
    )
    result_df = competitor_returns(returns_df, industry_df, DAYS[-1])
    assert collect_column(result_df, "competitor_return") == pytest.approx(
        [0.015, 5e14, 5e14], rel=1e-12
    )


def test_sharding_preserves_earnings_day_labels(spark, awkward, instruments):
    inputs = (
        read_trading_days(spark, awkward.path),
        read_events(spark, awkward.path),
        instruments,
    )
    assert_same_rows(
        label_earnings_days(*inputs, stocks_per_shard=2), label_earnings_days(*inputs)
    )


def test_small_tiles_produce_each_pair_exactly_once(spark, awkward, instruments):
    closes_df = read_closes(spark, awkward.path)
    tiled_df = screen_pairs(closes_df, instruments, stocks_per_tile=2)
    assert_same_rows(tiled_df, screen_pairs(closes_df, instruments))
