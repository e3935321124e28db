"""Return distributions grouped by calendar period, histogram bin or macroeconomic conditions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    first,
    floor,
    isnotnull,
    least,
    lit,
    sqrt,
    try_divide,
    unix_date,
    var_pop,
    var_samp,
    weekday,
    year,
)

from marketframe.functions.dates import period_start
from marketframe.functions.names import ticker_column_name
from marketframe.operators.columns import melt
from marketframe.operators.macro import attach_macro
from marketframe.panel import STOCKS, Panel


def period_stats(
    df: DataFrame,
    value: str = "returns",
    grains: Sequence[str] = ("weekday", "week", "month", "season", "year"),
    *,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Compute ``n``, ``mean``, ``variance``, ``min`` and ``max`` per series, grain and bucket.

    ``bucket`` is a string: the period's start date, or the zero-based day of the week when
    ``grain`` is ``weekday``.
    """
    bucket_exprs = {
        grain: (
            weekday(panel.time)
            if grain == "weekday"
            else unix_date(period_start(panel.time, grain))
        )
        for grain in grains
    }
    long_df = melt(
        df.where(isnotnull(value)), [*panel.by, value], bucket_exprs, "grain", "bucket"
    )
    stats_df = long_df.groupBy(*panel.by, "grain", "bucket").agg(
        count("*").alias("n"),
        avg(value).alias("mean"),
        var_samp(value).alias("variance"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    label_sql = (
        "if(grain = 'weekday', string(bucket), string(date_from_unix_date(bucket)))"
    )
    return stats_df.withColumn("bucket", expr(label_sql))


def histogram(
    df: DataFrame,
    value: str = "returns",
    bins: int = 20,
    *,
    split_by: Sequence[str] = (),
    panel: Panel = STOCKS,
) -> DataFrame:
    """Count the values (``n``) in each equal-width ``bin`` between a series' minimum and maximum.

    All ``split_by`` groups within a series use the same bin edges. Empty bins are omitted.
    """
    series_window = Window.partitionBy(*panel.by)
    bounds_df = df.where(isnotnull(value)).withColumns(
        {
            "_low": F.min(value).over(series_window),
            "_high": F.max(value).over(series_window),
        }
    )
    low = col("_low")
    value_range = col("_high") - col("_low")
    bin_index = coalesce(
        floor(try_divide(col(value) - low, value_range) * bins), lit(0)
    )
    bin_number = least(bin_index + 1, lit(bins)).cast("int").alias("bin")
    counts_df = bounds_df.groupBy(
        *panel.by, *split_by, bin_number, "_low", "_high"
    ).count()
    return counts_df.select(
        *panel.by,
        *split_by,
        "bin",
        (low + (col("bin") - 1) * value_range / bins).alias("bin_low"),
        (low + col("bin") * value_range / bins).alias("bin_high"),
        col("count").alias("n"),
    )


def conditional_stats(
    df: DataFrame,
    releases: DataFrame,
    series_ids: Sequence[str],
    value: str = "returns",
    buckets: int = 5,
) -> DataFrame:
    """Summarize ``value`` across all stocks by year and quantile bucket of each macro indicator.

    Rows with the same date have the same indicator values, so the input is pre-aggregated by day.
    Exact quantile boundaries are then computed over the days, weighted by their row counts.
    """
    daily_df = (
        df.where(isnotnull(value))
        .groupBy("date")
        .agg(
            count("*").alias("rows"),
            avg(value).alias("day_mean"),
            var_pop(value).alias("day_variance"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        )
    )
    macro_cols = {
        series_id: ticker_column_name("value", series_id) for series_id in series_ids
    }
    long_df = melt(
        attach_macro(daily_df, releases, series_ids),
        daily_df.columns,
        macro_cols,
        "series_id",
        "figure",
    )

    row_count = col("rows")
    series_window = Window.partitionBy("series_id")
    total = F.sum(row_count).over(series_window)
    rows_below = total - F.sum(row_count).over(series_window.orderBy(desc("figure")))
    bucketed_df = long_df.where("figure IS NOT NULL").withColumns(
        {
            "bucket": (floor(rows_below * buckets / total) + 1).cast("int"),
            "year": year("date"),
        }
    )

    group_keys = ("series_id", "bucket", "year")
    group_window = Window.partitionBy(*group_keys)
    mean = F.sum(row_count * col("day_mean")).over(group_window) / F.sum(
        row_count
    ).over(group_window)
    sum_sq = F.sum(
        row_count * (col("day_variance") + (col("day_mean") - col("mean")) ** 2)
    )
    return (
        bucketed_df.withColumn("mean", mean)
        .groupBy(*group_keys)
        .agg(
            F.sum(row_count).alias("n"),
            first("mean").alias("mean"),
            sqrt(try_divide(sum_sq, F.sum(row_count) - 1)).alias("std"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
        )
    )
