"""Pack many numeric columns into a few array or binary columns for matrix operations.

Spark disables whole-stage code generation above 100 columns and converts each cell individually
when sending data to Python. Packing keeps the schema narrow and passes the values to NumPy as a
matrix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, struct

from marketframe.functions.names import quoted
from marketframe.operators.columns import numeric_columns
from marketframe.operators.kernels import to_numpy


@dataclass(frozen=True)
class FeatureMatrix:
    """A DataFrame whose ``blocks`` columns, concatenated, hold the features listed in ``names``.

    If ``condensed`` is set, rows are pre-aggregated; see ``stats.moments.preaggregate_moments``.
    """

    rows: DataFrame
    names: tuple[str, ...]
    blocks: tuple[str, ...]
    condensed: bool = False

    @classmethod
    def of(cls, table: DataFrame | FeatureMatrix) -> FeatureMatrix:
        """Pack a DataFrame's numeric columns. A ``FeatureMatrix`` is returned unchanged."""
        if isinstance(table, FeatureMatrix):
            return table
        names = numeric_columns(table)
        return cls(
            table.withColumn("_block0", packed(names)), tuple(names), ("_block0",)
        )

    @property
    def values(self) -> Column:
        """The struct of block columns that a kernel receives as its input matrix."""
        return struct(*self.blocks)

    def where(self, condition: Column | str) -> FeatureMatrix:
        """Return a copy filtered to the rows that satisfy ``condition``."""
        return replace(self, rows=self.rows.where(condition))


def packed(columns: Sequence[str]) -> Column:
    """Pack numeric columns into a single array of doubles."""
    return expr(f"array({', '.join(f'double({quoted(name)})' for name in columns)})")


def pack_doubles(columns: Sequence[str]) -> Column:
    """Pack numeric columns into binary doubles, which cost more to build but are cheap to copy."""

    def encode(arrays: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in to_numpy(arrays)], pa.binary())

    return arrow_udf(encode, "binary")(packed(columns))


def pack_nulls(width: int) -> Column:
    """Return a literal equal to the output of ``pack_doubles`` for ``width`` null columns."""
    return lit(np.full(width, np.nan).tobytes())
