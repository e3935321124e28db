"""Split rows chronologically into training, validation and test sets.

A random split would leak future data into the training set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    get,
    lit,
    size,
    sort_array,
    unix_date,
    when,
)

from marketframe.panel import STOCKS, Panel

SPLITS = ("train", "val", "test")


@dataclass(frozen=True)
class SplitRatios:
    """Training and validation fractions. Sizes round down, and the test set gets the remainder."""

    train: float = 0.7
    val: float = 0.15

    def __post_init__(self) -> None:
        if self.train < 0 or self.val < 0 or self.train + self.val >= 1:
            raise ValueError(
                "train and val must not be negative and must leave rows for test"
            )

    def ends(self, total: Column) -> tuple[Column, Column]:
        """Return the exclusive end indices of the train and val splits for ``total`` items."""
        train_end = floor(total * self.train)
        return train_end, train_end + floor(total * self.val)


DEFAULT_SPLIT_RATIOS = SplitRatios()


def chronological_split(
    df: DataFrame,
    ratios: SplitRatios = DEFAULT_SPLIT_RATIOS,
    *,
    gap: int = 0,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Add a ``split`` label, applying ``ratios`` to each series' own row count.

    ``gap`` rows are dropped before each split boundary. Set it to the target horizon so that no
    target leaks prices from the next split.
    """
    train_end, val_end = ratios.ends(col("_length"))
    labelled = (
        df.withColumns({"_earlier": panel.position() - 1, "_length": panel.length()})
        .withColumn("split", _split_label(col("_earlier"), train_end, val_end))
        .drop("_earlier", "_length")
    )
    return _drop_gap_rows(labelled, gap, panel)


def shared_date_split(
    df: DataFrame,
    dates_df: DataFrame,
    ratios: SplitRatios = DEFAULT_SPLIT_RATIOS,
    *,
    gap: int = 0,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Add a ``split`` label using the same two cutoff dates for all series, for pooled models.

    The cutoffs are computed eagerly, in one aggregation over the distinct dates in ``dates_df``.
    With per-series cutoffs, one stock's training dates would overlap another's test dates.
    """
    calendar = (
        dates_df.select(panel.time)
        .distinct()
        .agg(sort_array(collect_list(unix_date(panel.time))).alias("days"))
    )
    end_indices = ratios.ends(size("days"))
    val_start, test_start = calendar.select(
        *(get("days", index) for index in end_indices)
    ).first()
    label = _split_label(unix_date(panel.time), lit(val_start), lit(test_start))
    return _drop_gap_rows(df.withColumn("split", label), gap, panel)


def _split_label(position: Column, val_start: Column, test_start: Column) -> Column:
    return (
        when(position < val_start, "train")
        .when(position < test_start, "val")
        .otherwise("test")
    )


def _drop_gap_rows(labelled: DataFrame, gap: int, panel: Panel) -> DataFrame:
    if not gap:
        return labelled
    lead_split = coalesce(panel.lead("split", gap), "split")
    return (
        labelled.withColumn("_ahead", lead_split).where("_ahead = split").drop("_ahead")
    )
