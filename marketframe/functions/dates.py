"""Date and timestamp expressions that are independent of the Spark session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    convert_timezone,
    date_from_unix_date,
    expr,
    floor,
    get,
    least,
    lit,
    month,
    pmod,
    timestamp_diff,
    timestamp_micros,
    trunc,
    unix_date,
    unix_seconds,
    weekday,
)

from marketframe.functions.names import quoted
from marketframe.functions.numeric import ColumnOrName, as_column

RELEASE_ZONE = "America/New_York"
SEASONS = ("winter", "spring", "summer", "autumn")
PERIODS = ("week", "month", "quarter", "season", "year")

# Time zones of the largest exchanges get a fast path. Other zones are still correct, but slower.
EXCHANGE_ZONES = (
    "America/New_York",
    "Europe/London",
    "Asia/Tokyo",
    "Europe/Berlin",
    "Europe/Paris",
    "Asia/Shanghai",
    "Asia/Hong_Kong",
    "Asia/Kolkata",
    "America/Toronto",
    "America/Chicago",
    "Australia/Sydney",
    "UTC",
)

_SECONDS_PER_DAY = 86_400
_DAYS_FROM_MONDAY_TO_EPOCH = 3


def session_date(ts_col: str = "ts", tz_col: str = "tz") -> Column:
    """Return the local date of timestamp ``ts_col`` in the time zone given by ``tz_col``.

    Spark resolves a literal time zone once per task but parses a time zone column for every row,
    which costs several times as much as the scan. Common zones therefore get literal CASE branches.
    """
    ts_col, tz_col = quoted(ts_col), quoted(tz_col)
    branches = " ".join(
        f"WHEN '{name}' THEN from_utc_timestamp({ts_col}, '{name}')"
        for name in EXCHANGE_ZONES
    )
    local_ts = expr(
        f"CASE {tz_col} {branches} ELSE from_utc_timestamp({ts_col}, {tz_col}) END"
    )
    return date_from_unix_date(
        floor(unix_seconds(local_ts) / _SECONDS_PER_DAY).cast("int")
    )


def wall_clock_date(local_ts: ColumnOrName) -> Column:
    """Return the date of a ``TIMESTAMP_NTZ`` value, without time zone conversion."""
    return as_column(local_ts).cast("date")


def localize_timestamp(local_ts: ColumnOrName, timezone: str = RELEASE_ZONE) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` value, read as local time in ``timezone``, to ``TIMESTAMP``."""
    utc_ts = convert_timezone(lit(timezone), lit("UTC"), local_ts)
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_micros(timestamp_diff("MICROSECOND", epoch, utc_ts))


def midnight(day: ColumnOrName) -> Column:
    """Return the start of ``day`` as a ``TIMESTAMP_NTZ``."""
    return as_column(day).cast("timestamp_ntz")


def is_weekend(day: ColumnOrName) -> Column:
    """Return whether ``day`` is a Saturday or Sunday."""
    return weekday(day) >= 5


def season(day: ColumnOrName) -> Column:
    """Return the Northern Hemisphere meteorological season (winter is December to February)."""
    index = floor(month(day) % 12 / 3).cast("int")
    return get(lit(list(SEASONS)), index)


def period_start(day: ColumnOrName, period: str) -> Column:
    """Truncate ``day`` to the start of its week (Monday), month, quarter, season or year."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
    if period == "season":
        return add_months(trunc(day, "month"), -(month(day) % 3))
    return trunc(day, period)


def business_day_index(day: ColumnOrName) -> Column:
    """Return a sequential Monday-to-Friday index. Weekends map to the preceding Friday."""
    weeks = floor((unix_date(day) + _DAYS_FROM_MONDAY_TO_EPOCH) / 7)
    return weeks * 5 + least(weekday(day), lit(4))


def add_weekdays(day: ColumnOrName, steps: ColumnOrName) -> Column:
    """Add ``steps`` weekdays (Monday to Friday) to ``day``."""
    index = business_day_index(day) + as_column(steps)
    epoch_days = floor(index / 5) * 7 + pmod(index, 5) - _DAYS_FROM_MONDAY_TO_EPOCH
    return date_from_unix_date(epoch_days.cast("int"))
