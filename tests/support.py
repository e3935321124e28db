"""Helpers for building inputs and comparing results."""

from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from marketframe.cli import discover_jobs
from marketframe.operators.kernels import to_record_batch, transposed
from marketframe.plans.sql import build_statement
from marketframe.sources.frames import create_local_df
from marketframe.sources.schemas import TABLE_SCHEMAS

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "TIMESTAMP": _UTC_TIMESTAMP,
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY": pa.list_(pa.struct({"feature": pa.string(), "weight": pa.float64()})),
}


class Dataset:
    """A directory of Parquet input tables, exposed as DuckDB views."""

    def __init__(self, folder: Path) -> None:
        self.path = str(folder)
        self.connection = duckdb.connect()
        for table in TABLE_SCHEMAS:
            path = folder / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                self.connection.read_parquet(str(files)).create_view(table)

    def expected(self, name: str) -> pa.Table:
        """Run the named job's SQL, or a shared SQL statement, in DuckDB and return the result."""
        return self.connection.sql(build_statement(name)).to_arrow_table()

    def frame(self, name: str) -> pd.DataFrame:
        """Return the expected result as a pandas DataFrame sorted by symbol and date."""
        return (
            self.expected(name)
            .to_pandas()
            .sort_values(["symbol", "date"], ignore_index=True)
        )

    def series(
        self, name: str, column: str
    ) -> Iterator[tuple[str, list[date], np.ndarray]]:
        """Yield ``(symbol, dates, values)`` per symbol, skipping rows where ``column`` is null."""
        for symbol, rows in self.frame(name).dropna(subset=column).groupby("symbol"):
            yield symbol, list(rows.date), rows[column].to_numpy()


@contextmanager
def running_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future[pa.Table]]]:
    """Submit the jobs named by the ``job`` parameter of the module's selected tests.

    Query planning dominates the runtime on small tables, so running jobs concurrently saves minutes.
    """
    items = (item for item in request.session.items if item.module is request.module)
    job_names = dict.fromkeys(item.callspec.params["job"] for item in items)
    jobs = discover_jobs()

    def run_job(name: str) -> pa.Table:
        return jobs[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(run_job, name) for name in job_names}
    finally:
        pool.shutdown(cancel_futures=True)


def least_squares_fit(regressors: Sequence[np.ndarray], target: np.ndarray) -> tuple:
    """Return reference OLS coefficients, t-values and the residual standard error.

    All values are NaN if the design matrix is rank deficient.
    """
    design = np.column_stack(regressors)
    if np.linalg.matrix_rank(design) < design.shape[1]:
        return (
            np.full(design.shape[1], np.nan),
            np.full(design.shape[1], np.nan),
            np.nan,
        )
    coefficients = np.linalg.lstsq(design, target)[0]
    residual_std = np.sqrt(
        np.sum((target - design @ coefficients) ** 2) / np.subtract(*design.shape)
    )
    std_errors = residual_std * np.sqrt(np.diag(np.linalg.inv(design.T @ design)))
    return (
        coefficients,
        coefficients / std_errors if residual_std else std_errors * np.nan,
        residual_std,
    )


def arrow_schema(table: str) -> pa.Schema:
    """Convert an input table's declared schema to Arrow without needing a Spark session."""
    columns = (
        column.split() for column in TABLE_SCHEMAS[table].split("<")[0].split(",")
    )
    return pa.schema({name: _ARROW_TYPES[data_type] for name, data_type in columns})


def write_table(
    folder: Path, table: str, rows: Iterable[dict], part: str | None = None
) -> None:
    """Write an input table as one Parquet file, or add a file named ``part`` to its directory."""
    path = folder / f"{table}.parquet"
    if part:
        path.mkdir(exist_ok=True)
        path /= f"{part}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(table)), path)


def make_table_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from rows using an input table's schema."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), arrow_schema(table)))


def weekdays(count: int, start: str = "2020-01-06") -> list[date]:
    """Return ``count`` consecutive weekdays (Monday to Friday) from ``start``."""
    return list(pd.bdate_range(start, periods=count).date)


def make_series_df(
    spark: SparkSession, column: str, **series: Sequence[float | None]
) -> DataFrame:
    """Create a DataFrame of ``column`` values on consecutive weekdays, one symbol per keyword."""
    rows = [
        (symbol, day, value)
        for symbol, values in series.items()
        for day, value in zip(weekdays(len(values)), values)
    ]
    return create_local_df(spark, rows, f"symbol STRING, date DATE, {column} DOUBLE")


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by symbol and date."""
    return [row[0] for row in df.orderBy("symbol", "date").select(column).collect()]


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | list[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and values match, ignoring row order.

    When ``expected`` is a list of rows, NaN is treated as null.
    """
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    elif isinstance(expected, list):
        assert all(len(row) == actual.num_columns for row in expected)
        expected = pa.table(
            to_record_batch(transposed(expected, actual.column_names), actual.schema)
        )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=tolerance, atol=tolerance
            )
            matches |= left.is_null().to_numpy() & right.is_null().to_numpy()
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())], bool
            )
        if not matches.all():
            first_mismatch = [matches.argmin()]
            raise AssertionError(
                f"{field.name} differs in {(~matches).sum()} rows, first:\n"
                f"{actual.take(first_mismatch).to_pylist()}\n{expected.take(first_mismatch).to_pylist()}"
            )
