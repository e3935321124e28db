"""Tests for point-in-time correctness: each row uses only data available as of its date."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from marketframe.cli import discover_jobs
from marketframe.operators.asof import asof_join
from marketframe.operators.datasets import MarketContext, build_lagged_feature_splits
from marketframe.operators.indicators import attach_recession
from marketframe.operators.macro import attach_macro, attach_macro_exact, join_releases
from marketframe.operators.peers import attach_peers
from marketframe.operators.returns import return_target, simple_returns
from marketframe.operators.windows import lag_features
from marketframe.sources.frames import create_local_df
from marketframe.sources.schemas import (
    BAR_VALUE_COLUMNS,
    RELEASES_SCHEMA,
    TABLE_SCHEMAS,
)
from tests.support import assert_same_rows, collect_column

CLOSE_SCHEMA = "symbol STRING, date DATE, close DOUBLE"
TODAY = date(2023, 6, 14)


def make_january_closes_df(spark, symbol, closes):
    return create_local_df(
        spark,
        [(symbol, date(2024, 1, day), closes[day]) for day in closes],
        CLOSE_SCHEMA,
    )


class TestWorkedExample:
    """Hand-computed results for five trading days, Thursday 4 to Wednesday 10 January 2024."""

    @pytest.fixture
    def stock(self, spark):
        return make_january_closes_df(
            spark, "X", {4: 100.0, 5: 110.0, 8: 99.0, 9: 99.0, 10: 123.75}
        )

    @pytest.fixture
    def releases(self, spark):
        rows = [
            (
                "M",
                datetime(2024, 1, 5),
                date(2023, 10, 1),
                3.8,
            ),  # Superseded by the later period
            ("M", datetime(2024, 1, 5), date(2023, 11, 1), 3.7),
            (
                "M",
                datetime(2024, 1, 6),
                date(2023, 12, 1),
                3.9,
            ),  # Released on a Saturday
            (
                "M",
                datetime(2024, 1, 10),
                date(2023, 10, 1),
                3.6,
            ),  # Revision of an earlier period
        ]
        return create_local_df(spark, rows, RELEASES_SCHEMA)

    def test_returns_targets_and_lags(self, stock):
        returns = [0.1, -0.1, 0, 0.25]
        assert collect_column(simple_returns(stock), "returns") == pytest.approx(
            [None, *returns]
        )
        assert collect_column(return_target(stock), "returns") == pytest.approx(
            [*returns, None]
        )
        assert collect_column(lag_features(stock, ["close"]), "close") == [
            None,
            100,
            110,
            99,
            99,
        ]

    @pytest.mark.parametrize(
        ("attach", "options", "values"),
        [
            (attach_macro, {}, [None, 3.7, 3.9, 3.9, 3.6]),
            (attach_macro, {"latest_period": True}, [None, 3.7, 3.9, 3.9, 3.9]),
            (attach_macro, {"strict": True}, [None, None, 3.9, 3.9, 3.9]),
            (attach_macro_exact, {}, [None, 3.7, 3.7, 3.7, 3.6]),
            (join_releases, {}, [None, 3.7, None, None, 3.6]),
        ],
    )
    def test_release_join_variants(self, stock, releases, attach, options, values):
        assert (
            collect_column(attach(stock, releases, ["M"], **options), "value_m")
            == values
        )

    def test_peer_returns_use_peer_trading_calendar(self, spark, stock):
        peer_df = make_january_closes_df(
            spark, "Y", {3: 40.0, 4: 50.0, 5: 55.0, 9: 44.0, 10: 44.0}
        )
        joined_df = attach_peers(stock, peer_df, ["Y"])
        assert collect_column(joined_df, "returns_y") == pytest.approx(
            [0.25, 0.1, None, -0.2, 0]
        )


def test_recession_flag_waits_for_late_arriving_periods_and_ignores_revisions(spark):
    rows = [
        ("M", datetime(2023, 4, 30), date(2023, 1, 1), 10.0),
        (
            "M",
            datetime(2023, 11, 2),
            date(2023, 4, 1),
            9.0,
        ),  # First published after the next period
        ("M", datetime(2023, 10, 30), date(2023, 7, 1), 8.0),
        ("M", datetime(2023, 11, 3), date(2023, 7, 1), 12.0),  # Revision
        ("M", datetime(2023, 11, 4), date(2023, 10, 1), 8.5),
    ]
    closes_df = create_local_df(
        spark, [("X", date(2023, 11, day), 1.0) for day in range(1, 5)], CLOSE_SCHEMA
    )
    flagged_df = attach_recession(
        closes_df, create_local_df(spark, rows, RELEASES_SCHEMA), "M"
    )
    assert collect_column(flagged_df, "in_recession") == [None, True, True, False]


def test_peer_and_macro_features_are_lagged_one_trading_day(spark):
    def collect_features(value):
        releases = [("M", datetime(2024, 1, 5), date(2024, 1, 1), value)]
        peers_df = make_january_closes_df(spark, "P", {4: 1.0, 5: value})
        context = MarketContext(
            create_local_df(spark, releases, RELEASES_SCHEMA), peers_df, ["M"], ["P"]
        )
        bars_df = make_january_closes_df(spark, "X", dict.fromkeys((4, 5, 8), 1.0))
        bars_df = bars_df.withColumns(dict.fromkeys(BAR_VALUE_COLUMNS, lit(1.0)))
        features_df = build_lagged_feature_splits(bars_df, context)
        return features_df.orderBy("date").select("value_m", "close_p").collect()

    for value in (2, 3):
        assert collect_features(value) == [(None, None), (None, 1), (value, value)]


KEY_STRATEGY = st.tuples(
    st.sampled_from("ABC"), st.integers(0, 12).map(lambda n: TODAY + timedelta(n))
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    left=st.lists(KEY_STRATEGY, min_size=15),
    right=st.dictionaries(KEY_STRATEGY, st.none() | st.integers(0, 99), min_size=8),
    strict=st.booleans(),
)
def test_asof_join_matches_brute_force_search(spark, left, right, strict):
    expected = []
    for symbol, day in left:
        candidate_keys = [
            key
            for key in right
            if key[0] == symbol and key[1] <= day - timedelta(strict)
        ]
        expected.append(
            (symbol, day, right[max(candidate_keys)] if candidate_keys else None)
        )
    left_df = create_local_df(spark, left, "symbol STRING, date DATE")
    right_df = create_local_df(
        spark, [(*key, right[key]) for key in right], CLOSE_SCHEMA
    )
    assert_same_rows(asof_join(left_df, right_df, strict=strict), expected)


@pytest.fixture(scope="module")
def past_only(awkward, tmp_path_factory):
    """Write a snapshot of the tables as of ``TODAY`` and return its path.

    Rows traded, published or announced after that date are excluded.
    """
    available_date_exprs = {
        "price_bars": "timezone(tz, ts)::DATE",
        "peer_bars": "timezone(tz, ts)::DATE",
        "macro_releases": "realtime_start::DATE",
        "regional_releases": "realtime_start::DATE",
        "corporate_events": "date",
    }
    data_dir = tmp_path_factory.mktemp("past")
    for table in TABLE_SCHEMAS:
        condition = (
            f"{available_date_exprs[table]} <= DATE '{TODAY}'"
            if table in available_date_exprs
            else "true"
        )
        snapshot = awkward.connection.sql(
            f"FROM {table} WHERE {condition}"
        ).to_arrow_table()
        pq.write_table(snapshot, data_dir / f"{table}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        "attach_macro_latest_period",
        "attach_regional_asof",
        "rate_spreads",
        "trailing_pe",
        "rolling_correlation",
        "impute_rolling_mean",
        "exponential_smoothing",
    ],
)
def test_features_have_no_lookahead_bias(spark, awkward, past_only, job):
    run_job = discover_jobs()[job]
    assert_same_rows(
        run_job(spark, past_only),
        run_job(spark, awkward.path).where(col("date") <= TODAY),
    )
