"""Features derived from corporate events such as earnings reports and dividends.

``events`` must be unique on symbol, kind and date, as returned by ``current_events``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    datediff,
    dense_rank,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)

from marketframe.functions.names import ticker_column_name
from marketframe.functions.numeric import positive_or_null, safe_divide
from marketframe.operators.asof import asof_fill, asof_join
from marketframe.operators.columns import melt
from marketframe.operators.peers import attach_peers
from marketframe.operators.shards import (
    STOCKS_PER_SHARD,
    assign_shards,
    join_group_facts,
)
from marketframe.panel import STOCKS

_QUARTERS_PER_YEAR = 4


def latest_fundamentals(
    df: DataFrame,
    events: DataFrame,
    kinds: Sequence[str] = ("earnings", "cash", "dividend"),
) -> DataFrame:
    """Add each kind's latest reported amount as ``<kind>``, and its date as ``<kind>_date``."""
    columns = []
    for kind in kinds:
        is_kind = col("kind") == kind
        columns.append(when(is_kind, col("amount")).alias(kind))
        columns.append(when(is_kind, col("date")).alias(f"{kind}_date"))
    reported = events.where(col("kind").isin(*kinds) & isnotnull("amount"))
    return asof_fill(df, reported.select(*STOCKS.key, *columns))


def price_earnings(df: DataFrame, events: DataFrame, price: str = "close") -> DataFrame:
    """Add ``trailing_eps`` from the last four reports, and ``pe`` if price and EPS are positive."""
    reports = events.where("kind = 'earnings' AND amount IS NOT NULL")
    # Round so that amounts that cancel out do not leave a tiny positive sum and a huge P/E ratio.
    eps_sum = F.round(F.sum("amount").over(STOCKS.trailing(_QUARTERS_PER_YEAR)), 6)
    trailing_eps = reports.select(
        *STOCKS.key,
        when(STOCKS.position() >= _QUARTERS_PER_YEAR, eps_sum).alias("trailing_eps"),
    )
    return asof_join(df, trailing_eps).withColumn(
        "pe", safe_divide(positive_or_null(price), positive_or_null("trailing_eps"))
    )


def event_distance(
    df: DataFrame, events: DataFrame, kinds: Sequence[str] = ("earnings", "dividend")
) -> DataFrame:
    """Add ``days_since_<kind>`` and ``days_until_<kind>``, in calendar days.

    An upcoming event is visible only from its announcement date. The next event can change only on
    an event or announcement date, so it is computed for those dates and forward-filled.
    """
    day = col("day")
    event = col("event")
    step = col("step")
    change_dates = array(
        "date", when(col("announced_on") < col("date"), col("announced_on"))
    )
    event_step = F.max(step).over(Window.partitionBy("symbol", "kind", "event"))
    # Rank the change dates, then repeat each announcement for every rank before its event.
    change_points = (
        STOCKS.colocate(events.where(col("kind").isin(*kinds)))
        .select(
            "symbol",
            "kind",
            col("date").alias("event"),
            explode(change_dates).alias("day"),
        )
        .where(day.isNotNull())
        .withColumn(
            "step", dense_rank().over(Window.partitionBy("symbol", "kind").orderBy(day))
        )
        .withColumn("last_step", greatest(step, event_step - 1))
        .withColumn("at", explode(sequence(step, "last_step")))
        .groupBy("symbol", "kind", "at")
        .agg(
            F.max(day).alias("date"),
            F.max(when(day == event, day)).alias("happened"),
            F.min(when(day < event, event)).alias("due"),
        )
    )
    fill_columns, distances = {}, {}
    for kind in kinds:
        is_kind = col("kind") == kind
        fill_columns[f"_last_{kind}"] = when(is_kind, col("happened"))
        # Wrap in a struct so that a null (nothing announced) overrides the forward-filled value.
        fill_columns[f"_next_{kind}"] = when(is_kind, struct("due"))
        distances[f"days_since_{kind}"] = datediff("date", f"_last_{kind}")
        distances[f"days_until_{kind}"] = datediff(f"_next_{kind}.due", "date")
    changes = change_points.withColumns(fill_columns).select(*STOCKS.key, *fill_columns)
    return asof_fill(df, changes).withColumns(distances).drop(*fill_columns)


def label_earnings_days(
    df: DataFrame,
    events: DataFrame,
    instruments: DataFrame,
    *,
    stocks_per_shard: int = STOCKS_PER_SHARD,
) -> DataFrame:
    """Add ``day_kind``: the stock's ``own`` earnings day, a ``competitor``'s, or any ``other``."""
    reports = events.where("kind = 'earnings'").select(*STOCKS.key)
    members = assign_shards(instruments, "industry_id", stocks_per_shard)
    industry_days = (
        reports.join(members, "symbol").select("industry_id", "date").distinct()
    )
    member_days = join_group_facts(members, industry_days, "industry_id").select(
        *STOCKS.key
    )
    earnings_days = member_days.withColumn("day_kind", lit("competitor"))
    earnings_days = earnings_days.union(reports.withColumn("day_kind", lit("own")))
    day_kinds = earnings_days.groupBy(*STOCKS.key).agg(
        F.max("day_kind").alias("day_kind")
    )
    labelled = df.join(day_kinds, STOCKS.key, "left").fillna({"day_kind": "other"})
    return labelled.select(*df.columns, "day_kind")


def earnings_periods(events: DataFrame) -> DataFrame:
    """Return the date ranges from the day after one earnings report to the day of the next."""
    reports = events.where("kind = 'earnings'")
    return reports.select(
        "symbol",
        date_add(STOCKS.lag("date"), 1).alias("period_start"),
        col("date").alias("period_end"),
    ).where("period_start IS NOT NULL")


def period_average(
    periods: DataFrame, peer_bars: DataFrame, peers: Sequence[str], label: str = "peer"
) -> DataFrame:
    """Return one row per period and peer, with the count ``n`` of closes and their ``mean_close``.

    Each distinct date range is exploded into days once, however many stocks share it. This turns
    a range join into an equi-join on the date.
    """
    bounds = ["period_start", "period_end"]
    days = (
        periods.select(*bounds)
        .distinct()
        .withColumn("_date", explode(sequence(*bounds)))
    )

    close_columns = {peer: ticker_column_name("close", peer) for peer in peers}
    aggregations = [
        struct(count(name).alias("n"), avg(name).alias("mean_close")).alias(name)
        for name in close_columns.values()
    ]
    daily_closes = attach_peers(days, peer_bars, peers, ["close"], time="_date")
    # Giving the aggregated side its own shuffle lets AQE split a skewed period on the other side.
    wide = periods.join(
        daily_closes.groupBy(*bounds).agg(*aggregations).hint("rebalance"), bounds
    )
    return melt(wide, periods.columns, close_columns, label).select(
        *periods.columns, label, "value.*"
    )
