"""Join bars to lookup tables that hold one row per calendar day.

Macroeconomic data, index levels and holidays are the same for every stock on a given day. They are
computed once per day, in a table whose size depends on the date range rather than the number of
stocks. That table is broadcast and joined on the date, so the bars are not shuffled unless it is
too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)

from marketframe.functions.names import require_unique_names
from marketframe.operators.columns import numeric_columns, select_columns
from marketframe.operators.matrix import FeatureMatrix, pack_nulls, pack_doubles
from marketframe.panel import Panel

DAY_COLUMN = "_day"

# Daily tables with more cells than this (64 MB at eight bytes each) use a shuffle join.
MAX_BROADCAST_CELLS = 8_000_000

_BOUNDARY_SALT_BUCKETS = 1021


@dataclass(frozen=True)
class DaySpan:
    """A daily table's date range, in days since the Unix epoch, and its rows per day.

    The span starts one day before the first row, so that this day can represent all earlier dates.
    """

    first: int
    last: int
    rows_per_day: int = 1

    @classmethod
    def measure(
        cls, df: DataFrame, day: Column | str, group: str | None = None
    ) -> DaySpan:
        """Run one small aggregation to find the range of ``day`` and the approximate group count."""
        epoch_day = unix_date(day)
        group_count = approx_count_distinct(group) if group else lit(1)
        first, last, rows_per_day = df.agg(
            F.min(epoch_day), F.max(epoch_day), group_count
        ).first()
        return cls(0, 0) if first is None else cls(first - 1, last, rows_per_day)

    @property
    def max_rows(self) -> int:
        """Maximum row count of a daily table with this span."""
        return (self.last - self.first + 1) * self.rows_per_day

    def spread(self, changes: DataFrame, panel: Panel) -> DataFrame:
        """Forward-fill each change daily until the next change in its series or the span's end.

        The first change in a series is also backfilled to the span's start, so every series has a
        row for every day. In backfilled rows, ``DAY_COLUMN`` is earlier than the time column.
        """
        start = when(panel.position() == 1, _day(self.first)).otherwise(col(panel.time))
        end = coalesce(date_sub(panel.lead(panel.time), 1), _day(self.last))
        return (
            changes.withColumns({"_start": start, "_end": end})
            .withColumn(DAY_COLUMN, explode(sequence("_start", "_end")))
            .drop("_start", "_end")
        )


@dataclass(frozen=True)
class DailyTable:
    """A lookup table keyed by ``DAY_COLUMN`` that covers ``span``.

    If ``open_ended``, dates outside the span are clamped to its first or last day.
    """

    rows: DataFrame
    span: DaySpan
    open_ended: bool = False

    def attach(
        self,
        df: DataFrame,
        time: str = "date",
        *,
        on: Sequence[str] = (),
        how: str = "left",
    ) -> DataFrame:
        """Join this table to ``df`` on the date and any additional join keys in ``on``."""
        width = len(self.rows.columns)
        return self._trimmed(df, time, width)._join(df, time, on, how, width)

    def extend(self, matrix: FeatureMatrix, time: str = "date") -> FeatureMatrix:
        """Append this table's numeric columns to a matrix, packing them only once per day."""
        names = numeric_columns(self.rows)
        block = f"_block{len(matrix.blocks)}"
        table = self._trimmed(matrix.rows, time, len(names))
        packed = replace(
            table, rows=table.rows.select(DAY_COLUMN, pack_doubles(names).alias(block))
        )
        joined = packed._join(matrix.rows, time, (), "left", width=len(names))
        rows = joined.withColumn(block, coalesce(block, pack_nulls(len(names))))
        return replace(
            matrix,
            rows=rows,
            names=(*matrix.names, *names),
            blocks=(*matrix.blocks, block),
        )

    def _trimmed(self, df: DataFrame, time: str, width: int) -> DailyTable:
        """Filter the table to the date range of ``df`` if it is too large to broadcast.

        A single outlier date can be enough to make it that large.
        """
        if self.span.max_rows * width <= MAX_BROADCAST_CELLS:
            return self
        span = self.span
        df_span = DaySpan.measure(df, time)
        first, last = (
            min(max(day, span.first), span.last)
            for day in (df_span.first, df_span.last)
        )
        rows = self.rows.where(col(DAY_COLUMN).between(_day(first), _day(last)))
        return replace(self, rows=rows, span=replace(span, first=first, last=last))

    def _join(
        self, df: DataFrame, time: str, on: Sequence[str], how: str, width: int
    ) -> DataFrame:
        value_columns = [
            name for name in self.rows.columns if name not in (*on, DAY_COLUMN)
        ]
        output_columns = require_unique_names([*df.columns, *value_columns])
        day = col(time)
        if self.open_ended:
            day = least(greatest(day, _day(self.span.first)), _day(self.span.last))
        left = df.withColumn(DAY_COLUMN, day)
        join_keys = [*on, DAY_COLUMN]
        if self.span.max_rows * width <= MAX_BROADCAST_CELLS:
            return select_columns(
                left.join(broadcast(self.rows), join_keys, how), output_columns
            )

        # Years of rows may be clamped to the first or last day, so salt those keys to avoid skew.
        is_boundary = col(DAY_COLUMN).isin(_day(self.span.first), _day(self.span.last))
        salt_buckets = when(is_boundary, _BOUNDARY_SALT_BUCKETS).otherwise(1)
        left = left.withColumn("_copy", pmod(unix_date(time), salt_buckets))
        right = self.rows.withColumn(
            "_copy", explode(sequence(lit(0), salt_buckets - 1))
        )
        # Giving this side its own shuffle lets AQE split a skewed day on the other side.
        right = right.hint("rebalance").hint("merge")
        return select_columns(
            left.join(right, [*join_keys, "_copy"], how), output_columns
        )


def _day(epoch_day: int) -> Column:
    return date_from_unix_date(lit(epoch_day))
