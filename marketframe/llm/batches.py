"""Apply vectorized kernels to a DataFrame in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import marketframe
from marketframe.llm.arrays import run_offsets, slice_by_budget

# Pickle kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(marketframe)

# Kernels use tens of bytes per byte of text; this keeps the working set near the CPU cache size.
BATCH_BYTES = 1 << 20

# Spark's default batch sizes suit narrow rows; text columns yield buffers of tens of megabytes.
_TEXT_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

# Kernels allocate the same few megabytes for every batch. These allocator settings let a task
# reuse that memory from a single heap, instead of having the OS map and zero new pages each time.
_WORKER_ENVIRONMENT = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(192 << 20),
    "NUMPY_MADVISE_HUGEPAGE": "0",
}

Columns = Mapping[str, object]
Batches = Iterator[pa.RecordBatch]


def configure_for_text(spark: SparkSession) -> None:
    """Tune a session to use less memory on large text rows, preserving any explicit settings."""
    for name, value in _WORKER_ENVIRONMENT.items():
        spark.sparkContext.environment.setdefault(name, value)
    for name, value in _TEXT_SPARK_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def release_memory() -> None:
    """Release a worker's unused memory, including NumPy's, to the OS at the end of a task.

    Spark reuses idle Python workers in rotation, so each would otherwise retain its peak memory
    usage for the rest of the session.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a long, the sanitized ``text`` and any extra columns as kernel input."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text(), *extra_cols
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Batches:
    """Split batches to at most ``batch_bytes`` each. An oversized row gets its own batch."""
    for batch in batches:
        for start, end in slice_by_budget(_row_sizes(batch), batch_bytes):
            yield batch[start:end]


def map_stream(
    df: DataFrame,
    kernel: Callable[[Batches], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each partition as an iterator of size-bounded batches.

    The kernel must yield mappings whose keys match the column names in ``schema``.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def apply_kernel(batches: Batches) -> Batches:
        results = kernel(split_batches(batches, batch_bytes))
        yield from (
            pa.RecordBatch.from_pydict(dict(columns), arrow_schema)
            for columns in results
        )
        release_memory()

    return df.mapInArrow(apply_kernel, output_schema)


def map_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply a stateless ``kernel`` to each batch. See ``map_stream``."""
    return map_stream(df, lambda batches: map(kernel, batches), schema, batch_bytes)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    kernel: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to batches of complete, sorted groups, along with the group offsets.

    Many small groups share one call. Keys must be non-null and the caller must bound group sizes.
    """

    def group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return run_offsets(*(batch[key].to_numpy(zero_copy_only=False) for key in keys))

    def apply_kernel(batches: Batches) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            offsets = group_offsets(rows)[:-1]
            pending = [rows[offsets[-1] :]]
            if offsets[-1]:
                yield kernel(rows[: offsets[-1]], offsets)
        for rows in pending:
            yield kernel(rows, group_offsets(rows))

    return map_stream(
        df.repartition(*keys).sortWithinPartitions(*keys, *order), apply_kernel, schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` for each key present on both sides. The caller must bound group sizes."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def apply_kernel(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        if not (left_group.num_rows and right_group.num_rows):
            return arrow_schema.empty_table()
        batches = (
            pa.concat_batches(group.to_batches()) for group in (left_group, right_group)
        )
        return pa.Table.from_pydict(dict(kernel(*batches)), arrow_schema)

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(apply_kernel, output_schema)
    )


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of each batch as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _row_sizes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), 8 * batch.num_columns)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            sizes += 4 * column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        elif column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes
