"""Read input files and validate them against a declared schema."""

import hashlib
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from marketframe.functions.names import quoted
from marketframe.operators.columns import union_by_name
from marketframe.sources.footers import sample_file_per_schema
from marketframe.sources.schemas import TABLE_SCHEMAS
from marketframe.storage.files import Location

# Text formats have no embedded schema to validate up front, so fail on the first malformed row.
_TEXT_OPTIONS = {
    "csv": {"header": "true", "enforceSchema": "false", "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    return read_files(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def read_tables(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> DataFrame:
    """Union input tables that share a schema, adding a ``source`` column with the table name."""
    return union_by_name(
        read_table(spark, data_dir, table).select(lit(table).alias("source"), "*")
        for table in tables
    )


def file_bytes(df: DataFrame) -> int:
    """Return the input size in bytes of a ``read_table`` result, based on Spark's file listing."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def input_fingerprint(
    spark: SparkSession, data_dir: str, tables: Sequence[str], *job_args: object
) -> str:
    """Hash the input tables' file fingerprints and the job arguments to detect completed runs."""
    fingerprints = [
        Location(spark, table_path(data_dir, table)).fingerprint() for table in tables
    ]
    return hashlib.sha256(repr((fingerprints, job_args)).encode()).hexdigest()


def read_files(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet, ORC, CSV or JSON files with ``schema``, converting NaN and infinity to null.

    Raises ``SchemaError`` if any Parquet or ORC file is missing a declared column, which Spark
    would otherwise read as null.
    """
    reader = spark.read.format(file_format)
    expected_schema = StructType.fromDDL(schema)
    if file_format in _TEXT_OPTIONS:
        df = (
            reader.schema(expected_schema)
            .options(**_TEXT_OPTIONS[file_format])
            .load(path)
        )
    else:
        df = reader.schema(expected_schema).load(path)
        check_files(spark, df.inputFiles(), schema, file_format)
    return nullify_non_finite(df)


def check_files(
    spark: SparkSession, files: Sequence[str], schema: str, file_format: str = "parquet"
) -> None:
    """Validate files against ``schema``, raising ``SchemaError`` with a mismatched file's path."""
    for file in map(unquote, sample_file_per_schema(spark, files, file_format)):
        # Set basePath so that partition directories such as "symbol=A" are discovered as columns.
        base_path = re.sub(r"(/[^/=]+=[^/]*)*/[^/]*$", "", file)
        actual_schema = (
            spark.read.format(file_format)
            .option("basePath", base_path)
            .load(file)
            .schema
        )
        check_schema(actual_schema, StructType.fromDDL(schema), file)


def check_schema(
    actual_schema: StructType, expected_schema: StructType, source: str
) -> None:
    """Raise ``SchemaError`` listing every expected column that is missing or has the wrong type."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name.lower())
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif actual != expected:
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in double columns.

    Spark includes NaN in counts and propagates it through sums and means.
    """
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    template = "if(abs({0}) < double('inf'), {0}, NULL)"
    return df.withColumns(
        {name: expr(template.format(quoted(name))) for name in double_columns}
    )
