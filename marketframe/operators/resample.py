"""Resample series by filling in missing dates or downsampling to longer periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    isnotnull,
    max_by,
    min_by,
    sequence,
    try_sum,
    when,
)

from marketframe.functions.dates import is_weekend, period_start
from marketframe.functions.names import quoted
from marketframe.operators.columns import melt
from marketframe.operators.windows import forward_fill
from marketframe.panel import STOCKS, Panel


def resample_to_weekdays(
    df: DataFrame,
    fill_columns: Sequence[str] = (),
    *,
    weekends: bool = False,
    panel: Panel = STOCKS
) -> DataFrame:
    """Resample each series to one row per weekday between its first and last date.

    ``is_added`` flags the inserted rows. ``fill_columns`` are forward-filled, including from
    weekend rows; other columns are null on inserted rows. Each row is exploded over the dates up
    to the next row, which avoids a join with a calendar table.
    """
    row_date = col(panel.time)
    last_day = coalesce(date_sub(panel.lead(row_date), 1), row_date)
    exploded = (
        forward_fill(df, fill_columns, panel=panel)
        .withColumn("_last_day", last_day)
        .withColumn("_grid_day", explode(sequence(row_date, "_last_day")))
    )
    if not weekends:
        exploded = exploded.where(~is_weekend("_grid_day"))

    is_original = col("_grid_day") == row_date
    original_values = {
        name: when(is_original, col(quoted(name)))
        for name in df.columns
        if name not in (*panel.key, *fill_columns)
    }
    resampled = exploded.withColumns(
        {**original_values, panel.time: col("_grid_day"), "is_added": ~is_original}
    )
    return resampled.drop("_last_day", "_grid_day")


def weekday_series(
    df: DataFrame, column: str = "close", *, panel: Panel = STOCKS
) -> DataFrame:
    """Forward-fill ``column`` onto every weekday between its first and last non-null value."""
    non_null = df.select(*panel.key, column).where(isnotnull(column))
    return resample_to_weekdays(non_null, (column,), panel=panel).drop("is_added")


def downsample(
    bars: DataFrame, grains: Sequence[str] = ("week", "month"), *, panel: Panel = STOCKS
) -> DataFrame:
    """Aggregate to one bar per series, ``grain`` and ``period_start``, ignoring nulls."""
    period_starts = {grain: period_start(panel.time, grain) for grain in grains}
    daily_bars = panel.colocate(bars) if len(period_starts) > 1 else bars
    melted = melt(daily_bars, bars.columns, period_starts, "grain", "period_start")

    def time_if_not_null(column: str) -> Column:
        return when(isnotnull(column), col(panel.time))

    return melted.groupBy(*panel.by, "grain", "period_start").agg(
        count("*").alias("bars"),
        min_by("open", time_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", time_if_not_null("close")).alias("close"),
        try_sum("volume").alias("volume"),
        F.sum("dividends").alias("dividends"),
    )
