"""Point-in-time indicators derived from macroeconomic releases."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    flatten,
    isnotnull,
    max_by,
    min_by,
    sort_array,
    struct,
)

from marketframe.functions.dates import wall_clock_date
from marketframe.functions.names import ticker_column_name
from marketframe.functions.numeric import growth
from marketframe.operators.asof import asof_join
from marketframe.operators.daily import DaySpan
from marketframe.operators.macro import (
    OBSERVATION_PANEL,
    observations_by_day,
    point_in_time_observations,
)
from marketframe.panel import Panel

_PERIOD_PANEL = Panel(("series_id",), "date")
_BASE_VERSION_PANEL = Panel(("series_id", "base_period"), "since")


def attach_spreads(
    df: DataFrame,
    releases: DataFrame,
    spreads: Mapping[str, tuple[str, str]],
    time: str = "date",
) -> DataFrame:
    """Add each named spread: the point-in-time value of its first series minus its second."""
    series = sorted({name for pair in spreads.values() for name in pair})
    observations = point_in_time_observations(
        releases.where(col("series_id").isin(series))
    ).drop("date")
    value_columns = {name: ticker_column_name("value", name) for name in series}
    differences = {
        name: col(value_columns[first]) - col(value_columns[second])
        for name, (first, second) in spreads.items()
    }
    joined = observations_by_day(
        observations, series, DaySpan.measure(observations, "since")
    ).attach(df, time)
    return joined.withColumns(differences).drop(*value_columns.values())


def attach_yearly_change(
    df: DataFrame, releases: DataFrame, series: str, name: str, time: str = "date"
) -> DataFrame:
    """Add the latest observation's year-over-year growth, using the base value known at release."""
    valid_releases = releases.where((col("series_id") == series) & isnotnull("value"))
    release_date = wall_clock_date("realtime_start")
    base_versions = valid_releases.groupBy(
        "series_id", col("date").alias("base_period"), release_date.alias("since")
    ).agg(max_by("value", "realtime_start").alias("base"))
    current = point_in_time_observations(valid_releases).withColumn(
        "base_period", add_months("date", -12)
    )
    changes = asof_join(current, base_versions, panel=_BASE_VERSION_PANEL).select(
        *OBSERVATION_PANEL.key, growth("value", "base").alias("change")
    )
    span = DaySpan.measure(valid_releases, release_date)
    joined = observations_by_day(changes, [series], span).attach(df, time)
    return joined.withColumnRenamed(ticker_column_name("change", series), name)


def attach_recession(
    df: DataFrame, releases: DataFrame, series: str, time: str = "date"
) -> DataFrame:
    """Add ``in_recession``: whether output fell for two consecutive periods as of ``period_date``.

    Only initial releases are used, so revisions never change past values. Each day compares the
    three latest periods published by then, even if they were released out of order.
    """
    valid_releases = releases.where((col("series_id") == series) & isnotnull("value"))
    initial_releases = valid_releases.groupBy(*_PERIOD_PANEL.key).agg(
        wall_clock_date(F.min("realtime_start")).alias("since"),
        min_by("value", "realtime_start").alias("value"),
    )
    releases_to_date = flatten(collect_list("prints").over(OBSERVATION_PANEL.so_far))
    recession_flags = (
        initial_releases.groupBy(*OBSERVATION_PANEL.key)
        .agg(collect_list(struct("date", "value")).alias("prints"))
        .withColumn("known", sort_array(releases_to_date, asc=False))
        .where("size(known) >= 3")
        .selectExpr(
            *OBSERVATION_PANEL.key,
            "known[0].date AS date",
            "known[0].value < known[1].value AND known[1].value < known[2].value AS fell",
        )
    )
    span = DaySpan.measure(valid_releases, wall_clock_date("realtime_start"))
    joined = observations_by_day(recession_flags, [series], span).attach(df, time)
    return joined.withColumnsRenamed(
        {
            ticker_column_name("date", series): "period_date",
            ticker_column_name("fell", series): "in_recession",
        }
    )
