"""Tests for date and time zone expressions, using Python and NumPy as the reference."""

from datetime import UTC, date, datetime, timedelta
from itertools import product
from zoneinfo import ZoneInfo

import numpy as np
from pyspark.sql.functions import col

from marketframe.functions import dates
from marketframe.sources.frames import create_local_df


def test_session_date_in_common_and_rare_time_zones(spark):
    zones = (
        *dates.EXCHANGE_ZONES,
        "Asia/Kathmandu",
        "Pacific/Auckland",
        "America/Los_Angeles",
    )
    starts = (datetime(1969, 12, 30, tzinfo=UTC), datetime(2024, 3, 9, tzinfo=UTC))
    timestamps = [
        start + timedelta(minutes=45 * step) for start in starts for step in range(100)
    ]
    rows = [
        (ts, tz, ts.astimezone(ZoneInfo(tz)).date())
        for ts, tz in product(timestamps, zones)
    ]
    df = create_local_df(spark, rows, "ts TIMESTAMP, tz STRING, expected DATE")
    assert df.where(dates.session_date() == col("expected")).count() == len(rows)


def test_localizing_release_times_preserves_wall_clock_time(spark):
    rows = [(datetime(2024, 1, 5),), (datetime(2024, 7, 5, 23, 30),)]
    result = create_local_df(spark, rows, "clock TIMESTAMP_NTZ").select(
        dates.wall_clock_date("clock").alias("day"),
        dates.localize_timestamp("clock").alias("instant"),
    )
    assert result.toArrow().to_pydict() == {
        "day": [date(2024, 1, 5), date(2024, 7, 5)],
        "instant": [
            datetime(2024, 1, 5, 5, tzinfo=UTC),
            datetime(2024, 7, 6, 3, 30, tzinfo=UTC),
        ],
    }


def test_add_weekdays_skips_weekends(spark):
    days = [date(1969, 12, 20) + timedelta(offset) for offset in range(21)]
    rows = [
        (day, steps, np.busday_offset(day, steps, roll="backward").item())
        for day, steps in product(days, (1, 2, 5, 6, 100))
    ]
    df = create_local_df(spark, rows, "day DATE, steps INT, expected DATE")
    assert df.where(
        dates.add_weekdays("day", "steps") == col("expected")
    ).count() == len(rows)
