"""Point-in-time joins of macroeconomic series to trading days.

Observations are joined on publication date. Joining on the reference period would introduce
look-ahead bias by exposing values that were published weeks or months later.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    isnotnull,
    struct,
    when,
)

from marketframe.functions.dates import wall_clock_date
from marketframe.operators.asof import asof_join
from marketframe.operators.columns import pivot_wide
from marketframe.operators.daily import DAY_COLUMN, DailyTable, DaySpan
from marketframe.operators.releases import deduplicate_releases
from marketframe.operators.shards import (
    STOCKS_PER_SHARD,
    assign_shards,
    join_group_facts,
)
from marketframe.operators.windows import forward_fill
from marketframe.panel import STOCKS, Panel

# Observations keyed by series and effective date.
OBSERVATION_PANEL = Panel(("series_id",), "since")


def point_in_time_observations(
    releases: DataFrame, *, latest_period: bool = False
) -> DataFrame:
    """Return the period (``date``) and ``value`` in effect per series and publication date.

    The publication date is returned as ``since``. By default the latest non-null release is used,
    even if it only revises an old period. With ``latest_period``, the latest revision of the most
    recent period to date is used, so the period never decreases.
    """
    sort_columns = (
        ("date", "realtime_start") if latest_period else ("realtime_start", "date")
    )
    daily = (
        releases.where("value IS NOT NULL")
        .groupBy("series_id", wall_clock_date("realtime_start").alias("since"))
        .agg(F.max(struct(*sort_columns, "value")).alias("figure"))
    )
    if latest_period:
        daily = daily.withColumn(
            "figure", F.max("figure").over(OBSERVATION_PANEL.so_far)
        )
    return daily.select(*OBSERVATION_PANEL.key, "figure.date", "figure.value")


def attach_macro(
    df: DataFrame,
    releases: DataFrame,
    series: Sequence[str],
    *,
    strict: bool = False,
    latest_period: bool = False,
    time: str = "date",
) -> DataFrame:
    """Add ``date_<series>`` and ``value_<series>``: the period and value as of each row's date.

    Observations never expire, so releases from weekends or before the first row are included.
    With ``strict``, a release is visible only from the day after its publication.
    """
    daily = macro_by_day(releases, series, strict=strict, latest_period=latest_period)
    return daily.attach(df, time)


def macro_by_day(
    releases: DataFrame,
    series: Sequence[str],
    *,
    strict: bool = False,
    latest_period: bool = False,
) -> DailyTable:
    """Build the daily lookup table of the columns that ``attach_macro`` adds."""
    selected = releases.where(col("series_id").isin(*series))
    observations = point_in_time_observations(selected, latest_period=latest_period)
    if strict:
        observations = observations.withColumn("since", date_add("since", 1))
    return observations_by_day(
        observations, series, DaySpan.measure(observations, "since")
    )


def observations_by_day(
    observations: DataFrame, series: Sequence[str], span: DaySpan
) -> DailyTable:
    """Pivot the observations in effect on each day into ``<column>_<series>`` columns."""
    value_columns = [
        name for name in observations.columns if name not in OBSERVATION_PANEL.key
    ]
    effective = span.spread(observations, OBSERVATION_PANEL).where(
        col(DAY_COLUMN) >= col(OBSERVATION_PANEL.time)
    )
    return DailyTable(
        pivot_wide(effective, DAY_COLUMN, "series_id", series, value_columns),
        span,
        open_ended=True,
    )


def join_releases(
    df: DataFrame, releases: DataFrame, series: Sequence[str], *, time: str = "date"
) -> DataFrame:
    """Add ``date_<series>`` and ``value_<series>`` on publication dates, and null otherwise."""
    selected = releases.where(col("series_id").isin(*series))
    span = DaySpan.measure(selected, wall_clock_date("realtime_start"))
    deduplicated = deduplicate_releases(selected).withColumnRenamed(
        "realtime_start", DAY_COLUMN
    )
    daily = pivot_wide(deduplicated, DAY_COLUMN, "series_id", series, ("date", "value"))
    return DailyTable(daily, span).attach(df, time)


def attach_macro_exact(
    df: DataFrame, releases: DataFrame, series: Sequence[str], *, panel: Panel = STOCKS
) -> DataFrame:
    """Join observations on the exact publication date, then forward-fill each added column.

    This reproduces datasets built with a merge and a forward fill. It drops every release
    published on a day when the stock did not trade, so prefer ``attach_macro`` for new work.
    """
    joined = join_releases(panel.colocate(df), releases, series, time=panel.time)
    return forward_fill(joined, joined.columns[len(df.columns) :], panel=panel)


def attach_regional(
    df: DataFrame,
    instruments: DataFrame,
    releases: DataFrame,
    *,
    stocks_per_shard: int = STOCKS_PER_SHARD,
) -> DataFrame:
    """Add each stock's regional ``series_id``, its latest observation and its age in days.

    The number of regional series grows with the number of stocks, and one series may cover most
    stocks, so they are too large to broadcast and too skewed to use as a window partition key.
    Observations are replicated to each stock instead.
    """
    members = assign_shards(instruments, "series_id", stocks_per_shard)
    observations = join_group_facts(
        members, point_in_time_observations(releases), "series_id"
    ).select(
        "symbol",
        col("since").alias("date"),
        col("since").alias("published"),
        col("date").alias("period_date"),
        "value",
    )
    series_lookup = instruments.select("symbol", "series_id")
    joined = asof_join(df, observations).join(series_lookup, "symbol", "left")
    age_days = datediff("date", "published").alias("age_days")
    return joined.select(
        *df.columns, "series_id", "published", "period_date", "value", age_days
    )


def lookahead_audit(
    df: DataFrame, releases: DataFrame, *, panel: Panel = STOCKS
) -> DataFrame:
    """Measure the look-ahead bias of joining on reference period, per stock and economic series.

    A day's hindsight value is the final revision of the latest period that had started by then.
    ``leaked_bars`` counts rows where that value was still unpublished, ``differing_bars`` counts
    rows where it differs from the point-in-time value, and ``mean_abs_gap`` is the mean absolute
    difference between the two.
    """
    has_value = isnotnull("value")
    by_publication = releases.select(
        "series_id",
        wall_clock_date("realtime_start").alias("since"),
        when(has_value, struct("realtime_start", "date", "value")).alias("known"),
    )
    by_period = releases.select(
        "series_id",
        col("date").alias("since"),
        when(has_value, struct("date", "realtime_start", "value")).alias("hindsight"),
    )
    timeline = by_publication.unionByName(by_period, allowMissingColumns=True)
    span = DaySpan.measure(timeline, "since", "series_id")

    value_columns = ("known", "hindsight")
    changes = (
        timeline.groupBy(*OBSERVATION_PANEL.key)
        .agg(*(F.max(name).alias(name) for name in value_columns))
        .withColumns(
            {name: F.max(name).over(OBSERVATION_PANEL.so_far) for name in value_columns}
        )
    )
    is_effective = col(DAY_COLUMN) >= col("since")
    daily = span.spread(changes, OBSERVATION_PANEL).select(
        DAY_COLUMN,
        "series_id",
        (
            is_effective
            & (wall_clock_date("hindsight.realtime_start") > col(DAY_COLUMN))
        ).alias("leaked"),
        when(is_effective, F.abs(col("hindsight.value") - col("known.value"))).alias(
            "gap"
        ),
    )

    trading_days = panel.colocate(df.select(*panel.key))
    return (
        DailyTable(daily, span, open_ended=True)
        .attach(trading_days, panel.time, how="inner")
        .groupBy(*panel.by, "series_id")
        .agg(
            count("*").alias("bars"),
            count_if("leaked").alias("leaked_bars"),
            count_if(col("gap") > 0).alias("differing_bars"),
            avg("gap").alias("mean_abs_gap"),
        )
    )
