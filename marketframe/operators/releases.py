"""Deduplicate and summarize the release history of economic series.

Releases are bitemporal: ``date`` is the reference period, and ``realtime_start`` is the
publication time. A period usually has several releases because of revisions.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, datediff, lit, max_by, min_by

from marketframe.functions.dates import wall_clock_date, midnight

RELEASE_KEY = ("series_id", "realtime_start", "date")


def release_history(
    releases: DataFrame, start: date, as_of: date, *, by: Sequence[str] = ("series_id",)
) -> DataFrame:
    """Return the latest value per period and publication date from ``start`` through ``as_of``."""
    published_at = col("realtime_start")
    in_range = releases.where(
        (published_at >= midnight(lit(start)))
        & (published_at < midnight(date_add(lit(as_of), 1)))
    )
    return (
        in_range.groupBy(*by, wall_clock_date(published_at).alias("day"), "date")
        .agg(max_by("value", published_at).alias("value"))
        .withColumnRenamed("day", "realtime_start")
    )


def deduplicate_releases(
    releases: DataFrame, *, by: Sequence[str] = ("series_id",)
) -> DataFrame:
    """Keep one row per series and publication date: the latest period published that day.

    ``periods`` counts the periods published that day. A day that only revises an old period
    returns that period, and the latest release is kept even if its value is null.
    """
    per_period = releases.groupBy(
        *by, wall_clock_date("realtime_start").alias("day"), "date"
    ).agg(max_by("value", "realtime_start").alias("value"))
    return per_period.groupBy(*by, col("day").alias("realtime_start")).agg(
        F.max("date").alias("date"),
        max_by("value", "date").alias("value"),
        count("*").alias("periods"),
    )


def release_revisions(
    releases: DataFrame, *, by: Sequence[str] = ("series_id",)
) -> DataFrame:
    """Return each period's first and last value, initial publication lag and net revision."""
    versions = releases.where("value IS NOT NULL").dropDuplicates(
        [*by, "realtime_start", "date"]
    )
    per_period = versions.groupBy(*by, "date").agg(
        count("*").alias("versions"),
        wall_clock_date(F.min("realtime_start")).alias("first_published"),
        min_by("value", "realtime_start").alias("first_value"),
        wall_clock_date(F.max("realtime_start")).alias("last_published"),
        max_by("value", "realtime_start").alias("last_value"),
    )
    return per_period.withColumns(
        {
            "delay_days": datediff("first_published", "date"),
            "revision": col("last_value") - col("first_value"),
        }
    )
