"""Screen stocks in the same industry for prices that are correlated but not cointegrated.

The result has one row per pair of stocks, computed without a self-join on daily rows. Each stock's
history is collected into a single row, industries are sharded into tiles of a few dozen stocks, and
each task compares two tiles. A larger industry therefore produces more tasks, not larger ones.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    log,
    size,
    struct,
    unix_date,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketframe.operators.kernels import to_record_batch, transposed
from marketframe.operators.shards import assign_shards, replicate_to_shards
from marketframe.stats.cointegration import ENGLE_GRANGER_CRITICAL, engle_granger

STOCKS_PER_TILE = 32

_PAIR_SCHEMA = pa.schema(
    {
        "symbol_a": pa.string(),
        "symbol_b": pa.string(),
        "n": pa.int64(),
        "level_correlation": pa.float64(),
        "change_correlation": pa.float64(),
        "statistic": pa.float64(),
    }
)


def screen_pairs(
    closes: DataFrame,
    instruments: DataFrame,
    *,
    min_days: int = 100,
    corr_threshold: float = 0.7,
    stocks_per_tile: int = STOCKS_PER_TILE,
) -> DataFrame:
    """Compare the log closes of each pair of stocks in an industry over their ``n`` common days.

    A pair is ``spurious`` if its absolute ``level_correlation`` exceeds ``corr_threshold`` but its
    Engle-Granger ``statistic`` shows no cointegration. Pairs with a constant series are skipped.
    """
    series_df = (
        closes.where("close > 0")
        .repartition("symbol")
        .groupBy("symbol")
        .agg(collect_list(struct(unix_date("date"), log("close"))).alias("series"))
        .where(size("series") >= min_days)
    )
    # Spark underestimates the size of the collected series and would otherwise broadcast them.
    shards_df = assign_shards(instruments, "industry_id", stocks_per_tile).hint(
        "shuffle_hash"
    )
    tiled_df = series_df.join(shards_df, "symbol")
    replicated_df = replicate_to_shards(tiled_df, "other")
    pairs_df = replicated_df.groupBy(
        "industry_id", least("shard", "other"), greatest("shard", "other")
    ).applyInArrow(
        lambda stocks: _compare_tiles(stocks, min_days), from_arrow_schema(_PAIR_SCHEMA)
    )

    is_spurious = (F.abs("level_correlation") > corr_threshold) & (
        col("statistic") >= ENGLE_GRANGER_CRITICAL
    )
    return pairs_df.withColumn("spurious", coalesce(is_spurious, lit(False)))


def _compare_tiles(stocks: pa.Table, min_days: int) -> pa.Table:
    """Compute statistics for each pair of stocks across two tiles, or within a single tile."""
    stocks = stocks.sort_by("symbol")
    symbols, tiles, other_tiles = (
        stocks[name].to_pylist() for name in ("symbol", "shard", "other")
    )
    days, log_closes = zip(
        *(
            [field.to_numpy() for field in series.values.flatten()]
            for series in stocks["series"]
        )
    )

    rows = []
    for i, j in combinations(range(len(symbols)), 2):
        if tiles[j] != other_tiles[i]:
            continue
        _, idx_a, idx_b = np.intersect1d(
            days[i], days[j], assume_unique=True, return_indices=True
        )
        a, b = log_closes[i][idx_a], log_closes[j][idx_b]
        if len(a) >= min_days and np.ptp(a) > 0 and np.ptp(b) > 0:
            correlations = _correlation(a, b), _correlation(np.diff(a), np.diff(b))
            statistic = engle_granger(a, b).statistic
            rows.append((symbols[i], symbols[j], len(a), *correlations, statistic))
    return pa.Table.from_batches(
        [to_record_batch(transposed(rows, _PAIR_SCHEMA.names), _PAIR_SCHEMA)]
    )


def _correlation(a: np.ndarray, b: np.ndarray) -> float:
    if np.ptp(a) == 0 or np.ptp(b) == 0:
        return np.nan
    a, b = a - a.mean(), b - b.mean()
    return (a @ b) / np.sqrt((a @ a) * (b @ b))
