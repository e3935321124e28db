"""Calendar features: date parts and national holidays."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    dayofmonth,
    dayofyear,
    isnotnull,
    month,
    weekday,
    weekofyear,
    when,
    year,
)

from marketframe.functions.dates import midnight, season
from marketframe.operators.daily import DAY_COLUMN, DailyTable, DaySpan
from marketframe.panel import Panel

_HOLIDAY_PANEL = Panel(("country",), "holiday")


def calendar_features(df: DataFrame, time: str = "date") -> DataFrame:
    """Add date parts that capture seasonality. Monday is day 0; week numbers are ISO."""
    return df.withColumns(
        {
            "year": year(time),
            "month": month(time),
            "day_of_month": dayofmonth(time),
            "day_of_week": weekday(time),
            "day_of_year": dayofyear(time),
            "week_of_year": weekofyear(time),
            "season": season(time),
            "midnight": midnight(time),
        }
    )


def flag_holidays(
    df: DataFrame, holidays: DataFrame, country: str, time: str = "date"
) -> DataFrame:
    """Add ``is_holiday`` for one country's holidays."""
    holiday_dates = holidays.where(col("country") == country).select(
        col("date").alias("_holiday")
    )
    joined = df.join(holiday_dates.distinct(), col(time) == col("_holiday"), "left")
    return joined.withColumn("is_holiday", isnotnull("_holiday")).drop("_holiday")


def holiday_features(
    df: DataFrame, holidays: DataFrame, time: str = "date"
) -> DataFrame:
    """Add ``is_holiday`` and the days since the previous and until the next one, by ``country``."""
    holiday_dates = holidays.select("country", col("date").alias("holiday"))
    span = DaySpan.measure(holiday_dates, "holiday", "country")
    adjacent_holidays = holiday_dates.distinct().withColumns(
        {
            "previous": _HOLIDAY_PANEL.lag("holiday"),
            "next": _HOLIDAY_PANEL.lead("holiday"),
        }
    )
    day, holiday = col(DAY_COLUMN), col("holiday")
    daily = span.spread(adjacent_holidays, _HOLIDAY_PANEL).select(
        "country",
        DAY_COLUMN,
        when(holiday <= day, holiday).alias("_latest"),
        col("previous").alias("_previous"),
        when(holiday > day, holiday).otherwise(col("next")).alias("_next"),
    )

    is_holiday = col("_latest").eqNullSafe(col(time))
    previous_holiday = when(is_holiday, col("_previous")).otherwise(col("_latest"))
    features = {
        "is_holiday": is_holiday,
        "days_since_holiday": datediff(time, previous_holiday),
        "days_until_holiday": datediff("_next", time),
    }
    joined = DailyTable(daily, span, open_ended=True).attach(df, time, on=("country",))
    return joined.withColumns(features).drop("_latest", "_previous", "_next")
