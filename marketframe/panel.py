"""Partition keys, time ordering and window specs for long-format panel data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, row_number

# Above this partition count, shuffle tracking overhead outweighs the benefit of smaller tasks.
_MAX_PARTITIONS = 50_000


@dataclass(frozen=True)
class Panel:
    """The key columns of a table of daily series, with at most one row per series and date.

    This uniqueness makes per-series windows safe at any scale: a series' size is bounded by the
    number of calendar days, however often it was downloaded. Operators that use the same panel
    also share one shuffle and one sort. Offsets count rows rather than days, so the row before a
    Monday is usually a Friday.
    """

    by: tuple[str, ...] = ("symbol",)
    time: str = "date"

    def __post_init__(self) -> None:
        if isinstance(self.by, str) or not self.by:
            raise ValueError("by must be a non-empty tuple of column names")

    @property
    def key(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.by, self.time]

    def per(self, *columns: str) -> Panel:
        """Return a panel with ``columns`` appended to the partition key."""
        return Panel((*self.by, *columns), self.time)

    @property
    def ordered(self) -> WindowSpec:
        """The window partitioned by series and ordered by time."""
        return Window.partitionBy(*self.by).orderBy(self.time)

    @property
    def whole(self) -> WindowSpec:
        """The unbounded window over all rows of the series."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    @property
    def so_far(self) -> WindowSpec:
        """The expanding window from the start of the series through the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def trailing(self, rows: int) -> WindowSpec:
        """Return a sliding window of ``rows`` rows ending at the current row."""
        return self.ordered.rowsBetween(1 - rows, Window.currentRow)

    def before(self, rows: int | None = None) -> WindowSpec:
        """Return a window of up to ``rows`` rows (default: all) strictly before the current row."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding if rows is None else -rows, -1
        )

    def lag(self, column: Column | str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows before the current row."""
        return F.lag(column, offset).over(self.ordered)

    def lead(self, column: Column | str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows after the current row."""
        return F.lead(column, offset).over(self.ordered)

    def position(self) -> Column:
        """Return the 1-based row number within the series."""
        return row_number().over(self.ordered)

    def length(self) -> Column:
        """Return the row count of the current row's series."""
        return count("*").over(self.whole)

    def colocate(self, df: DataFrame, num_partitions: int = 0) -> DataFrame:
        """Repartition by series key ahead of a step that increases the row count.

        Later windows and aggregations that include the series key reuse this partitioning, so the
        expanded rows are never shuffled. Spark sizes partitions by compressed bytes regardless of
        compute cost, so callers can request ``num_partitions`` above the default parallelism.
        """
        if num_partitions > df.sparkSession.sparkContext.defaultParallelism:
            return df.repartition(min(num_partitions, _MAX_PARTITIONS), *self.by)
        return df.repartition(*self.by)


STOCKS = Panel()
