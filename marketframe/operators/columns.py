"""Rename, select and reshape columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import first, lit, stack, struct

from marketframe.functions.names import (
    quoted,
    require_unique_names,
    sanitized,
    ticker_column_name,
)
from marketframe.functions.numeric import ColumnOrName, as_column


def lower_column_names(df: DataFrame, *, sanitize: bool = False) -> DataFrame:
    """Lowercase column names. ``sanitize`` also turns spaces and punctuation into underscores."""
    return df.toDF(
        *require_unique_names(map(sanitized if sanitize else str.lower, df.columns))
    )


def suffix_columns(
    df: DataFrame,
    ticker: str,
    *,
    keep: Sequence[str] = ("date",),
    separator: str = "_",
    sanitize: bool = False,
) -> DataFrame:
    """Append ``ticker`` to every column name not in ``keep``, to avoid collisions in a join."""

    def add_suffix(name: str) -> str:
        return (
            ticker_column_name(name, ticker)
            if sanitize
            else f"{name}{separator}{ticker}"
        )

    return rename_columns(
        df, {name: add_suffix(name) for name in df.columns if name not in keep}
    )


def rename_columns(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously. Unlike Spark, raise on an unknown column or name collision."""
    unknown = [name for name in names if name not in df.columns]
    if unknown:
        raise ValueError(f"no such columns: {', '.join(unknown)}")
    return df.toDF(*require_unique_names(names.get(name, name) for name in df.columns))


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns in order by their literal names, which may contain dots, as tickers do."""
    return df.selectExpr(*map(quoted, names))


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer and floating-point columns."""
    numeric_types = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    return [name for name, data_type in df.dtypes if data_type in numeric_types]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def melt(
    df: DataFrame,
    keep: Sequence[str],
    values: Mapping[str | int, ColumnOrName],
    label: str,
    value: str = "value",
) -> DataFrame:
    """Unpivot ``values`` to long format, with each key in ``label`` and its value in ``value``.

    Unlike ``DataFrame.unpivot``, this preserves partitioning, so grouping the result by series
    needs no further shuffle.
    """
    stack_args: list[Column] = []
    for name, column in values.items():
        stack_args += [lit(name), as_column(column)]
    return df.select(*keep, stack(lit(len(values)), *stack_args).alias(label, value))


def pivot_wide(
    df: DataFrame, key: str, label: str, labels: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Pivot rows that are unique on ``key`` and ``label`` into ``<field>_<label>`` columns.

    Columns are created for every entry in ``labels``, and are null for a label with no rows.
    """
    names = require_unique_names(
        ticker_column_name(field, name) for name in labels for field in fields
    )
    aliases = [f"_slot{index}" for index in range(len(labels))]
    pivoted = df.groupBy(key).pivot(label, list(labels)).agg(first(struct(*fields)))
    flattened = pivoted.toDF(key, *aliases).selectExpr(
        quoted(key), *(f"{alias}.*" for alias in aliases)
    )
    return flattened.toDF(key, *names)
