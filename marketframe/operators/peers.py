"""Enrich each stock with data from other instruments: indices, exchange rates and competitors."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    isnotnull,
    lit,
    try_divide,
    when,
)

from marketframe.functions.names import ticker_column_name
from marketframe.operators.columns import pivot_wide
from marketframe.operators.daily import DAY_COLUMN, DailyTable, DaySpan
from marketframe.operators.returns import simple_returns
from marketframe.operators.shards import (
    STOCKS_PER_SHARD,
    assign_shards,
    replicate_to_shards,
)
from marketframe.panel import STOCKS

_OUTLIER_RETURN_THRESHOLD = 1_000


def attach_peers(
    df: DataFrame,
    peer_bars: DataFrame,
    peers: Sequence[str],
    columns: Sequence[str] | None = None,
    *,
    time: str = "date",
) -> DataFrame:
    """Add each peer's same-day values and ``returns``, or just ``columns``, as ``<column>_<peer>``.

    Returns are computed on the peer's own trading calendar. Values are not forward-filled on days
    when the peer did not trade. A single join is used regardless of the number of peers.
    """
    return peers_by_day(peer_bars, peers, columns).attach(df, time)


def peers_by_day(
    peer_bars: DataFrame, peers: Sequence[str], columns: Sequence[str] | None = None
) -> DailyTable:
    """Build the lookup table for ``attach_peers``, with a row for each day any peer traded."""
    peer_returns = simple_returns(peer_bars.where(col("symbol").isin(*peers)))
    columns = columns or [
        name for name in peer_returns.columns if name not in STOCKS.key
    ]
    daily = pivot_wide(
        peer_returns.withColumnRenamed("date", DAY_COLUMN),
        DAY_COLUMN,
        "symbol",
        peers,
        columns,
    )
    return DailyTable(daily, DaySpan.measure(peer_returns, "date"))


def attach_peer_return(
    df: DataFrame, peer_bars: DataFrame, peer: str, name: str
) -> DataFrame:
    """Add one peer's same-day return as column ``name``."""
    joined = attach_peers(df, peer_bars, [peer], ["returns"])
    return joined.withColumnRenamed(ticker_column_name("returns", peer), name)


def relative_returns(
    df: DataFrame,
    peer_bars: DataFrame,
    benchmarks: Sequence[str],
    returns: str = "returns",
) -> DataFrame:
    """Add ``excess_<benchmark>``: the row's return minus the benchmark's same-day return."""
    benchmark_columns = {
        ticker_column_name("excess", peer): ticker_column_name("returns", peer)
        for peer in benchmarks
    }
    excess_returns = {
        name: col(returns) - col(column) for name, column in benchmark_columns.items()
    }
    joined = attach_peers(df, peer_bars, benchmarks, ["returns"])
    return joined.withColumns(excess_returns).drop(*benchmark_columns.values())


def competitor_returns(
    df: DataFrame,
    instruments: DataFrame,
    as_of: Column | date,
    *,
    survivor_days: int = 30,
    stocks_per_shard: int = STOCKS_PER_SHARD,
) -> DataFrame:
    """Add the number of ``competitors`` with same-day ``returns`` and their mean return.

    ``survivor_return`` is the mean over competitors still trading within ``survivor_days`` of
    ``as_of``; its difference from ``competitor_return`` is the survivorship bias. Leave-one-out
    means subtract each stock's contribution from its industry totals, which avoids a pairwise
    self-join.
    """
    is_survivor = (
        datediff(lit(as_of), F.max("date").over(STOCKS.whole)) <= survivor_days
    )
    members = assign_shards(instruments, "industry_id", stocks_per_shard)
    sharded = df.withColumn("surviving", when(is_survivor, col("returns"))).join(
        members, "symbol", "left"
    )
    aggregates = []
    for column in ("returns", "surviving"):
        aggregates.append(count(column).alias(f"count_{column}"))
        aggregates += [
            F.sum(term).alias(name)
            for name, term in _split_by_magnitude(column).items()
        ]
    with_industry = sharded.where("industry_id IS NOT NULL")
    industry_totals = with_industry.groupBy("industry_id", "shards", "date").agg(
        *aggregates
    )

    def leave_one_out_count(column: str) -> Column:
        return col(f"count_{column}") - isnotnull(column).cast("int")

    def leave_one_out_mean(column: str) -> Column:
        inlier_sum, outlier_sum = (
            col(name) - term for name, term in _split_by_magnitude(column).items()
        )
        return try_divide(inlier_sum + outlier_sum, leave_one_out_count(column))

    # Stocks without an industry never match; salt their null join keys by symbol to avoid skew.
    sharded = sharded.withColumn("shard", coalesce("shard", F.hash("symbol")))
    return sharded.join(
        replicate_to_shards(industry_totals), ["industry_id", "shard", "date"], "left"
    ).select(
        *df.columns,
        coalesce(leave_one_out_count("returns"), lit(0)).alias("competitors"),
        leave_one_out_mean("returns").alias("competitor_return"),
        leave_one_out_mean("surviving").alias("survivor_return"),
    )


def _split_by_magnitude(column: str) -> dict[str, Column]:
    """Split ``column`` into inlier and outlier terms that are summed separately.

    In a single sum, an extreme return from one bad price would destroy the floating-point
    precision of all the other terms.
    """
    return {
        f"usual_{column}": expr(
            f"if(abs({column}) < {_OUTLIER_RETURN_THRESHOLD}, {column}, 0)"
        ),
        f"huge_{column}": expr(
            f"if(abs({column}) >= {_OUTLIER_RETURN_THRESHOLD}, {column}, 0)"
        ),
    }
