"""Find the distinct schemas of Parquet or ORC files by reading only their footers."""

import hashlib
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs, orc, parquet
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from marketframe.operators.kernels import to_record_batch

_SIGNATURE_SCHEMA = pa.schema({"file": pa.string(), "signature": pa.string()})


def sample_file_per_schema(
    spark: SparkSession, files: Sequence[str], file_format: str
) -> list[str]:
    """Return one representative file per distinct schema, reading footers on the executors.

    A file that PyArrow cannot open is treated as having a unique schema, so it is still validated.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uris = batch["file"].to_pylist()
            signatures = [_schema_signature(uri, file_format) for uri in uris]
            yield to_record_batch(
                {"file": uris, "signature": signatures}, _SIGNATURE_SCHEMA
            )

    if len(files) <= 1:
        return list(files)
    files_df = spark.createDataFrame(pa.table({"file": files}))
    signatures_df = files_df.mapInArrow(
        compute_signatures, "file STRING, signature STRING"
    )
    return sorted(
        file
        for _, file in signatures_df.groupBy("signature").agg(F.min("file")).collect()
    )


def _schema_signature(uri: str, file_format: str) -> str:
    try:
        file_system, path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
        with file_system.open_input_file(path) as file:
            schema = (
                orc.ORCFile(file).schema
                if file_format == "orc"
                else parquet.read_schema(file)
            )
    except (OSError, ValueError):
        return uri
    return hashlib.sha256(schema.remove_metadata().serialize()).hexdigest()
