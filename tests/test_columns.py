"""Tests for column renaming and reshaping."""

import pytest

from marketframe import Panel
from marketframe.operators.columns import (
    lower_column_names,
    melt,
    rename_columns,
    select_columns,
    suffix_columns,
    pivot_wide,
)
from marketframe.sources.frames import create_local_df


@pytest.fixture
def feed(spark):
    return create_local_df(
        spark, [(1, 2.0, 3.0)], "date INT, Close DOUBLE, `Stock Splits` DOUBLE"
    )


def test_lower_column_names_keeps_spaces_unless_sanitizing(feed):
    assert lower_column_names(feed).columns == ["date", "close", "stock splits"]
    assert lower_column_names(feed, sanitize=True).columns == [
        "date",
        "close",
        "stock_splits",
    ]


@pytest.mark.parametrize(
    ("ticker", "options", "name"),
    [
        ("^IDX1", {}, "Stock Splits_^IDX1"),
        ("ACME", {"separator": ""}, "Stock SplitsACME"),
        ("^IDX1", {"sanitize": True}, "stock_splits_idx1"),
        ("FX1=X", {"sanitize": True}, "stock_splits_fx1"),
        ("ACME.L", {"sanitize": True}, "stock_splits_acme_l"),
    ],
)
def test_suffix_columns_skips_key_column(feed, ticker, options, name):
    assert suffix_columns(feed, ticker, **options).columns[::2] == ["date", name]


def test_select_columns_supports_dotted_names(feed):
    suffixed_df = suffix_columns(feed, "ACME.L")
    assert select_columns(suffixed_df, ["Close_ACME.L", "date"]).first() == (2, 1)


def test_rename_columns_can_swap_names(feed):
    assert rename_columns(feed, {"date": "Close", "Close": "date"}).columns[:2] == [
        "Close",
        "date",
    ]


def test_name_collisions_and_unknown_columns_raise(feed):
    with pytest.raises(ValueError, match="collide: close"):
        lower_column_names(feed.toDF("date", "Close", "close"))
    with pytest.raises(ValueError, match="collide: close"):
        rename_columns(feed, {"Stock Splits": "close"})
    with pytest.raises(ValueError, match="no such columns: Clsoe"):
        rename_columns(feed, {"Clsoe": "close"})
    with pytest.raises(ValueError, match="collide: close_a"):
        pivot_wide(feed, "date", "symbol", ["A", "^A"], ["close"])


def test_pivot_wide_inverts_melt_and_keeps_missing_labels(spark):
    wide_df = create_local_df(
        spark, [(1, 2.0, None)], "day INT, value_a DOUBLE, value_b DOUBLE"
    )
    long_df = melt(wide_df, ["day"], {"A": "value_a", "B": "value_b"}, "label")
    assert long_df.collect() == [(1, "A", 2.0), (1, "B", None)]
    pivoted_row = pivot_wide(
        long_df, "day", "label", ["A", "B", "C"], ["value"]
    ).first()
    assert pivoted_row.asDict() == {
        "day": 1,
        "value_a": 2.0,
        "value_b": None,
        "value_c": None,
    }


@pytest.mark.parametrize("by", [(), "symbol"])
def test_panel_rejects_invalid_series_key(by):
    with pytest.raises(ValueError, match="non-empty tuple"):
        Panel(by)
