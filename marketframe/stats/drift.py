"""Detect distribution drift and variance change points in a series."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from marketframe.functions.aggregates import varies
from marketframe.operators.columns import melt
from marketframe.operators.kernels import Columns, apply_per_series
from marketframe.operators.splits import SPLITS
from marketframe.panel import STOCKS, Panel

# Avoids log(0) in the cost of a constant segment.
_VARIANCE_FLOOR = 1e-10


def split_drift(
    df: DataFrame, value: str = "returns", *, panel: Panel = STOCKS
) -> DataFrame:
    """Measure the drift of each series' validation and test splits from its training split.

    Returns ``mean_shift``, ``std_ratio`` and the Kolmogorov-Smirnov statistic ``ks_distance``.
    Values are first rounded to 12 decimals so that floating-point error does not break ties.
    """
    rounded_df = df.where(isnotnull(value)).select(
        *panel.by, "split", F.round(value, 12).alias("x")
    )
    cumulative_window = Window.partitionBy(*panel.by).orderBy("x")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    split_values = {split: when(col("split") == split, col("x")) for split in SPLITS}
    ecdfs = {
        f"{split}_share": try_divide(
            count(x).over(cumulative_window), count(x).over(full_window)
        )
        for split, x in split_values.items()
    }
    train = split_values.pop("train")

    def compare_to_train(split: str) -> Column:
        train_std = when(varies(train), stddev_samp(train))
        return struct(
            count(split_values[split]).alias("n"),
            count(train).alias("n_train"),
            (avg(split_values[split]) - avg(train)).alias("mean_shift"),
            try_divide(stddev_samp(split_values[split]), train_std).alias("std_ratio"),
            F.max(F.abs(col(f"{split}_share") - col("train_share"))).alias(
                "ks_distance"
            ),
        ).alias(split)

    wide_df = (
        rounded_df.withColumns(ecdfs)
        .groupBy(*panel.by)
        .agg(*map(compare_to_train, split_values))
    )
    long_df = melt(wide_df, panel.by, {split: split for split in split_values}, "split")
    return long_df.select(*panel.by, "split", "value.*").where("n > 0 AND n_train > 0")


def variance_segments(
    df: DataFrame,
    value: str = "returns",
    *,
    min_length: int = 60,
    min_gain: float = 30.0,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Split each series' non-null values into numbered segments at variance change points.

    Uses binary segmentation. A segment of m values has cost ``m * log(variance)`` and is split at
    the lowest-cost point as long as that reduces the cost by more than ``min_gain``.
    """
    return apply_per_series(
        df.where(isnotnull(value)),
        partial(_binary_segmentation, min_length=min_length, min_gain=min_gain),
        (panel.time, value),
        "segment INT, first_date DATE, last_date DATE, n BIGINT, mean DOUBLE, std DOUBLE",
        panel,
    )


def _binary_segmentation(
    days: np.ndarray, values: np.ndarray, min_length: int, min_gain: float
) -> Columns:
    segments, pending = [], [(0, len(values))]
    while pending:
        start, stop = pending.pop()
        change_point = _find_best_change_point(values[start:stop], min_length, min_gain)
        if change_point is None:
            segments.append((start, stop))
        else:
            pending += [(start + change_point, stop), (start, start + change_point)]

    starts, stops = np.array(segments).T
    return {
        "segment": np.arange(1, len(segments) + 1),
        "first_date": days[starts],
        "last_date": days[stops - 1],
        "n": stops - starts,
        "mean": [values[start:stop].mean() for start, stop in segments],
        "std": [values[start:stop].std() for start, stop in segments],
    }


def _find_best_change_point(
    values: np.ndarray, min_length: int, min_gain: float
) -> int | None:
    """Return the lowest-cost split index, or None if no split gains more than ``min_gain``."""
    candidates = np.arange(min_length, len(values) - min_length + 1)
    if not len(candidates):
        return None
    prefix_costs = _prefix_costs(values)
    suffix_costs = _prefix_costs(values[::-1])[::-1]
    costs = prefix_costs[candidates - 1] + suffix_costs[candidates]
    return (
        int(candidates[costs.argmin()])
        if prefix_costs[-1] - costs.min() > min_gain
        else None
    )


def _prefix_costs(values: np.ndarray) -> np.ndarray:
    """Return the cost of every prefix, shifting by the first value for numerical stability."""
    shifted = values - values[0]
    counts = np.arange(1, len(values) + 1)
    variances = np.cumsum(shifted**2) / counts - (np.cumsum(shifted) / counts) ** 2
    return counts * np.log(np.maximum(variances, 0) + _VARIANCE_FLOOR)
