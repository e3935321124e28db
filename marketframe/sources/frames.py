"""Create Spark DataFrames from local data."""

from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketframe.operators.columns import lower_column_names
from marketframe.sources.tables import nullify_non_finite


def ingest_frame(
    spark: SparkSession, pdf: pd.DataFrame, **constants: object
) -> DataFrame:
    """Convert a pandas DataFrame, such as one ticker's downloaded history, to a Spark DataFrame.

    The index becomes a column, column names are sanitized and NaN becomes null. Spark timestamps
    store no time zone, so a tz-aware index becomes the ``ts`` and ``tz`` columns that
    ``daily_bars`` expects. ``constants`` adds literal columns, such as ``symbol="ACME"``.
    """
    timezone = getattr(pdf.index, "tz", None)
    if timezone is not None:
        pdf = pdf.tz_convert("UTC").rename_axis("ts").assign(tz=str(timezone))
    elif isinstance(pdf.index, pd.DatetimeIndex):
        pdf = pdf.set_axis(pd.Index(pdf.index.date, name="date"))
    flat_pdf = pdf.reset_index(drop=isinstance(pdf.index, pd.RangeIndex)).assign(
        **constants
    )
    df = spark.createDataFrame(pa.Table.from_pandas(flat_pdf, preserve_index=False))
    return nullify_non_finite(lower_column_names(df, sanitize=True))


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid launching Python tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
