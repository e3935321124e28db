"""Apply a NumPy function to each series, for recursive calculations that SQL cannot express."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import marketframe
from marketframe.functions.numeric import ColumnOrName, as_column
from marketframe.panel import Panel

# Pickle kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(marketframe)

Columns = Mapping[str, ArrayLike]


def apply_per_series(
    df: DataFrame,
    kernel: Callable[..., Columns],
    inputs: Sequence[ColumnOrName],
    schema: str,
    panel: Panel,
) -> DataFrame:
    """Call ``kernel`` once per series, with one array per input, in time order.

    The kernel must return equal-length columns named as in ``schema``; the series key is prepended
    to them. Nulls become NaN on input, and NaN becomes null on output. A task holds one series in
    memory at a time, and a series has at most one row per calendar day.
    """
    names = [f"_input{index}" for index in range(len(inputs))]
    kernel_schema = StructType.fromDDL(schema)
    output_schema = StructType(
        [df.schema[name] for name in panel.by] + kernel_schema.fields
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)
    group_keys, time = panel.by, panel.time

    def apply_kernel(series: pa.Table) -> pa.Table:
        times = to_numpy(series[time])
        if (times[1:] < times[:-1]).any():
            series = series.sort_by(time)
        result = kernel(*(to_numpy(series[name]) for name in names))
        num_rows = len(next(iter(result.values())))
        key_columns = {
            name: pa.repeat(series[name][0], num_rows) for name in group_keys
        }
        return pa.Table.from_batches(
            [to_record_batch({**key_columns, **result}, arrow_schema)]
        )

    selected = df.select(
        *panel.key, *(as_column(c).alias(n) for c, n in zip(inputs, names))
    )
    return selected.groupBy(*group_keys).applyInArrow(apply_kernel, output_schema)


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy array with NaN for null. Packed columns become 2-D."""
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    if pa.types.is_struct(column.type):
        return np.hstack([to_numpy(block) for block in column.flatten()])
    if pa.types.is_list(column.type):
        return to_numpy(column.flatten()).reshape(len(column), -1)
    if column.type in (pa.binary(), pa.large_binary()):
        fixed_size = column.cast(pa.binary(len(column[0].as_buffer())))
        width = fixed_size.type.byte_width
        data = fixed_size.buffers()[1].slice(
            fixed_size.offset * width, len(fixed_size) * width
        )
        return np.frombuffer(data).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def transposed(rows: Sequence[Sequence[object]], names: Sequence[str]) -> Columns:
    """Transpose a possibly empty sequence of rows into named columns."""
    return {name: [row[index] for row in rows] for index, name in enumerate(names)}


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Convert named arrays to an Arrow record batch, replacing NaN with null."""
    arrays = [
        pa.array(columns[field.name], field.type, from_pandas=True) for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
