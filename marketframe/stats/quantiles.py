"""Daily cross-sectional quantiles, for data where one day's rows do not fit in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    greatest,
    isnotnull,
    least,
    percentile_approx,
    when,
)

from marketframe.operators.daily import DAY_COLUMN, DailyTable, DaySpan


def quantile_name(probability: float) -> str:
    """Return the column name for a quantile, such as ``p05``."""
    return f"p{round(probability * 100):02d}"


def approximate_quantiles(
    value: Column | str, probabilities: Sequence[float], accuracy: int
) -> list[Column]:
    """Build quantile aggregates from one shared sketch, with rank error up to ``1 / accuracy``."""
    sketch = percentile_approx(value, list(probabilities), accuracy)
    return [
        sketch[index].alias(quantile_name(p)) for index, p in enumerate(probabilities)
    ]


def daily_quantiles(
    df: DataFrame,
    value: str = "returns",
    probabilities: Sequence[float] = (0.05, 0.25, 0.5, 0.75, 0.95),
    *,
    accuracy: int = 500,
    time: str = "date",
) -> DataFrame:
    """Compute each day's exact non-null count ``n`` and approximate quantiles of ``value``."""
    return (
        df.where(isnotnull(value))
        .groupBy(time)
        .agg(
            count("*").alias("n"),
            *approximate_quantiles(value, probabilities, accuracy),
        )
    )


def attach_daily_median(
    df: DataFrame, value: str, name: str, *, accuracy: int = 10_000, time: str = "date"
) -> DataFrame:
    """Add the exact median of ``value`` over all rows of the same day.

    A quantile sketch first gives lower and upper bounds on each day's median. Clipping values to
    those bounds preserves the median and leaves few enough distinct values to count and sort.
    ``df`` is scanned several times, so materialize it first.
    """
    span = DaySpan.measure(df, time)
    values_df = df.select(time, value).dropna()
    margin = 3 / accuracy
    bounds_df = values_df.groupBy(col(time).alias(DAY_COLUMN)).agg(
        percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "_bracket"
        )
    )
    clipped = least(greatest(value, get("_bracket", 0)), get("_bracket", 1))
    counts_df = (
        DailyTable(bounds_df, span)
        .attach(values_df, time, how="inner")
        .groupBy(col(time).alias(DAY_COLUMN), clipped.alias("value"))
        .count()
    )

    cumulative_window = Window.partitionBy(DAY_COLUMN).orderBy("value")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    midpoint_offset = 2 * F.sum("count").over(cumulative_window) - F.sum("count").over(
        full_window
    )
    lower_median = F.min(when(col("past_half") >= 0, col("value")))
    upper_median = F.min(when(col("past_half") > 0, col("value")))
    median = ((lower_median + upper_median) / 2).alias(name)
    medians_df = (
        counts_df.withColumn("past_half", midpoint_offset)
        .groupBy(DAY_COLUMN)
        .agg(median)
    )
    return DailyTable(medians_df, span).attach(df, time)
