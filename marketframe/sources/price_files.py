"""Parse price downloads saved as CSV text.

Column order, spelling and extra columns vary between files, so a single CSV schema cannot read
them all. Each header is resolved once per file and applied to that file's lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode_outer,
    replace,
    size,
    split,
    substring,
    transform,
    translate,
    trim,
    when,
)

from marketframe.functions.numeric import finite_or_null
from marketframe.operators.latest import get_latest_rows
from marketframe.operators.shards import ensure_min_partitions
from marketframe.panel import STOCKS
from marketframe.sources.schemas import BAR_VALUE_COLUMNS
from marketframe.storage import materialize

_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_ZONED_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d {_HOUR_MINUTE_PATTERN}:[0-5]\d[+-]{_HOUR_MINUTE_PATTERN}\z"
_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"

_COLUMNS = ("date", *BAR_VALUE_COLUMNS)


@dataclass(frozen=True)
class ParsedFiles:
    """Valid and quarantined records parsed from a set of price files.

    ``bars`` has one row per symbol and date: the last valid line with the highest ``file_id``.
    ``quarantine`` has one row per rejected line and a single header row per rejected file, each
    with a ``reason``.
    """

    bars: DataFrame
    quarantine: DataFrame


def parse_price_files(files: DataFrame) -> ParsedFiles:
    """Parse each file's ``body`` in a single pass. Invalid numeric values become null."""
    lines = materialize(
        _validate_lines(_validate_headers(ensure_min_partitions(files))).select(
            *STOCKS.key,
            *(_parse_number(name).alias(name) for name in BAR_VALUE_COLUMNS),
            *("file_id", "line_number", "reason"),
            when(isnotnull("reason"), array_join("fields", ",")).alias("text"),
        )
    )
    valid_df = lines.where("reason IS NULL").drop("reason", "text")
    rejected_df = lines.where("reason IS NOT NULL").select(
        "file_id", "symbol", "line_number", "reason", "text"
    )
    bars = get_latest_rows(valid_df, STOCKS.key, ("file_id", "line_number")).drop(
        "line_number"
    )
    return ParsedFiles(bars, rejected_df)


def _validate_headers(files: DataFrame) -> DataFrame:
    """Split files into ``lines``, resolve column positions and flag errors in ``file_reason``."""
    header_number = array_position(transform("lines", lambda line: line != ""), True)
    header = get("lines", col("header_number") - 1)
    column_names = transform(
        split(header, ","), lambda name: translate(lower(trim(name)), " ", "_")
    )
    reason = (
        when(isnull("names"), "empty file")
        .when(size(array_distinct("names")) < size("names"), "colliding column names")
        .when(~array_contains("names", "date"), "no date column")
        .when(~array_contains("names", "close"), "no close column")
    )
    body = replace(coalesce("body", lit("")), lit("\r\n"), lit("\n"))
    positions = {
        f"{name}_at": array_position("names", name).cast("int") for name in _COLUMNS
    }
    return (
        files.select("file_id", "symbol", split(body, "\n").alias("lines"))
        .withColumn("header_number", header_number.cast("int"))
        .withColumn("names", column_names)
        .withColumns({"file_reason": reason, "width": size("names"), **positions})
    )


def _validate_lines(files: DataFrame) -> DataFrame:
    """Explode files into data lines with ``fields``, ``date`` and any rejection ``reason``.

    A rejected file produces only its header line.
    """
    line_number = col("line_number")
    header_number = col("header_number")
    should_keep = when(
        isnull("file_reason"), (line_number > header_number) & (col("line") != "")
    ).otherwise(line_number == greatest(header_number, lit(1)))

    raw_date = _get_field("date")
    parsed_date = when(
        raw_date.rlike(_ZONED_TIMESTAMP_PATTERN),
        substring(raw_date, 1, 10).try_cast("date"),
    )
    reason = coalesce(
        "file_reason",
        when(size("fields") != col("width"), "wrong number of fields"),
        when(isnull("date"), "invalid date"),
    )
    return (
        files.select("*", posexplode_outer("lines").alias("index", "line"))
        .withColumn("line_number", col("index") + 1)
        .where(should_keep)
        # Wrap the split in a generator so it is not re-evaluated by every downstream filter.
        .withColumn("fields", explode(array(split("line", ","))))
        .withColumn("date", parsed_date)
        .withColumn("reason", reason)
    )


def _get_field(name: str) -> Column:
    """Return the line's trimmed value for a column, or null if the file lacks that column."""
    return trim(get("fields", col(f"{name}_at") - 1))


def _parse_number(name: str) -> Column:
    raw_value = _get_field(name)
    if name == "volume":
        return when(raw_value.rlike(_INTEGER_PATTERN), raw_value.try_cast("bigint"))
    return when(
        raw_value.rlike(_DECIMAL_PATTERN), finite_or_null(raw_value.try_cast("double"))
    )
