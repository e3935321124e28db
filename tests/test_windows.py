"""Tests for per-series window operators: returns, forward fill, trailing windows and splits."""

import math
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketframe import Panel
from marketframe.operators.resample import resample_to_weekdays
from marketframe.operators.returns import return_target, simple_returns
from marketframe.operators.splits import (
    SplitRatios,
    chronological_split,
    shared_date_split,
)
from marketframe.operators.trailing import trailing_moments
from marketframe.operators.windows import forward_fill, rolling_stats
from marketframe.sources.frames import create_local_df
from tests.support import make_series_df, collect_column, weekdays

NUMBER_STRATEGY = (
    st.none() | st.sampled_from([0.1, 0.1, 7.0]) | st.integers(-1000, 1000).map(float)
)


def test_undefined_returns_are_null(spark):
    closes_df = make_series_df(
        spark, "close", A=[2.0, 0.0, 3.0, None, 1e-300, 1e300, -1e300]
    )
    assert collect_column(simple_returns(closes_df), "returns") == [
        None,
        -1,
        None,
        None,
        None,
        None,
        -2,
    ]


def test_log_return_target_requires_two_positive_prices(spark):
    closes_df = make_series_df(spark, "close", A=[1.0, math.e, -1.0, -2.0])
    assert collect_column(return_target(closes_df, log=True), "returns") == [
        1,
        None,
        None,
        None,
    ]


def test_forward_fill_does_not_backfill_or_cross_series(spark):
    closes_df = make_series_df(spark, "close", A=[None, 1.0, None, None, 2.0], B=[None])
    assert collect_column(forward_fill(closes_df), "close") == [None, 1, 1, 1, 2, None]


def test_operators_support_custom_panel_columns(spark):
    rows = [
        ("north", "tea", date(2024, 1, day), sales)
        for day, sales in ((5, 2.0), (8, 3.0))
    ]
    sales_df = create_local_df(
        spark, rows, "shop STRING, item STRING, day DATE, sales DOUBLE"
    )
    panel = Panel(("shop", "item"), "day")
    resampled_df = resample_to_weekdays(sales_df, ["sales"], weekends=True, panel=panel)
    returns_df = simple_returns(resampled_df, "sales", panel=panel)
    assert returns_df.orderBy("day").select("is_added", "returns").collect() == [
        (False, None),
        (True, 0),
        (True, 0),
        (False, 0.5),
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.tuples(NUMBER_STRATEGY, NUMBER_STRATEGY), max_size=25), min_size=8
    ),
    st.integers(1, 9),
)
def test_trailing_moments_match_numpy_for_each_window(spark, series, window_size):
    rows = [
        (symbol, day, index, *pair)
        for symbol, pairs in enumerate(series)
        for index, (day, pair) in enumerate(zip(weekdays(25), pairs))
    ]
    df = create_local_df(
        spark, rows, "symbol INT, date DATE, place INT, x DOUBLE, y DOUBLE"
    )
    for row in trailing_moments(df, window_size, "x", "y").collect():
        history = series[row.symbol][: row.place + 1]
        window = [pair for pair in history[-window_size:] if None not in pair]
        actual = row.trailing
        assert actual.n == len(window)
        if window:
            x, y = np.array(window).T
            dx, dy = x - x.mean(), y - y.mean()
            assert (actual.min_x, actual.max_y, actual.xx == 0) == (
                x.min(),
                y.max(),
                np.ptp(x) == 0,
            )
            assert (actual.mean_x, actual.xx, actual.xy, actual.yy) == pytest.approx(
                (x.mean(), dx @ dx, dx @ dy, dy @ dy), abs=1e-8
            )


def test_outlier_does_not_affect_rolling_std_after_leaving_window(spark):
    closes_df = make_series_df(spark, "close", A=[1e15, 1.0, 2.0, 3.0, 0.1, 0.1, 0.1])
    stddevs = collect_column(rolling_stats(closes_df, rows=3), "rolling_std")
    assert (stddevs[1], stddevs[3], stddevs[6]) == (None, 1, 0)


def test_split_sizes_round_down_in_floating_point(spark):
    split_sizes = {
        1: (0, 0, 1),
        10: (7, 1, 2),
        20: (14, 3, 3),
        90: (62, 13, 15),
        1481: (1036, 222, 223),
    }
    closes_df = make_series_df(
        spark, "close", **{f"{size:04d}": [1.0] * size for size in split_sizes}
    )
    expected = [
        split
        for counts in split_sizes.values()
        for split in np.repeat(["train", "val", "test"], counts)
    ]
    assert collect_column(chronological_split(closes_df), "split") == expected


def test_gap_drops_rows_whose_target_leaks_into_next_split(spark):
    closes_df = make_series_df(spark, "close", A=np.arange(20.0))
    assert collect_column(chronological_split(closes_df, gap=2), "close") == [
        *range(12),
        14,
        17,
        18,
        19,
    ]


def test_shared_date_split_uses_same_cutoffs_for_all_series(spark):
    closes_df = make_series_df(spark, "close", A=[1.0] * 4, B=[1.0] * 2)
    split_df = shared_date_split(closes_df, closes_df, SplitRatios(0.5, 0.25))
    assert collect_column(split_df, "split") == [
        "train",
        "train",
        "val",
        "test",
        "train",
        "train",
    ]


def test_split_ratios_must_leave_rows_for_test_split():
    with pytest.raises(ValueError, match="leave rows for test"):
        SplitRatios(0.9, 0.1)
