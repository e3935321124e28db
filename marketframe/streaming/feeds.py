"""Read input tables as Structured Streaming file sources."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketframe.sources.schemas import TABLE_SCHEMAS
from marketframe.sources.tables import check_files, nullify_non_finite, table_path
from marketframe.storage.files import Location
from marketframe.storage.versions import VersionFolders

# Micro-batch size limit. A failure reprocesses at most this many bytes, or one file if larger.
BATCH_BYTES = 8 << 30

# Column holding each row's source file path, used for schema validation.
FILE_COLUMN = "_file"

_STAGED_FILES_PER_BATCH = 3

# By default, Spark silently skips files modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Feed:
    """Configuration for streaming an input table in micro-batches of at most ``batch_bytes``.

    By default, a directory is streamed in place. A micro-batch cannot be smaller than one file, so
    set ``replay_batches`` to stream a single file or one that gets overwritten. New and modified
    files are then staged as smaller files and streamed in roughly that many micro-batches.
    """

    batch_bytes: int = BATCH_BYTES
    replay_batches: int | None = None

    def open(
        self, spark: SparkSession, data_dir: str, table: str, staging_dir: str
    ) -> DataFrame:
        """Return a streaming DataFrame for ``table``. Replays stage files under ``staging_dir``."""
        path = table_path(data_dir, table)
        if not self.replay_batches:
            return stream_files(spark, path, table, self.batch_bytes)
        staged_versions = VersionFolders(Location(spark, staging_dir) / table)
        _stage_new_files(
            spark,
            path,
            table,
            staged_versions,
            self.replay_batches * _STAGED_FILES_PER_BATCH,
        )
        replay_batch_bytes = max(
            version.details["bytes"] // self.replay_batches
            + version.details["largest_file"]
            - 1
            for version in staged_versions.newest_first()
        )
        stream_df = stream_files(
            spark,
            f"{staged_versions.root.path}/*",
            table,
            min(replay_batch_bytes, self.batch_bytes),
        )
        return stream_df.drop(FILE_COLUMN)


REPLAY_FEED = Feed(replay_batches=3)


def stream_files(
    spark: SparkSession, source_dir: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` using the declared schema of ``table``."""
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": _MAX_FILE_AGE}
    stream_df = (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .options(**options)
        .parquet(source_dir)
    )
    return nullify_non_finite(
        stream_df.withColumn(FILE_COLUMN, col("_metadata.file_path"))
    )


def checked_batch(rows: DataFrame, table: str) -> DataFrame:
    """Validate the source files of a ``stream_files`` micro-batch and drop ``FILE_COLUMN``.

    Raises ``SchemaError`` if a file does not match the declared schema of ``table``.
    """
    if FILE_COLUMN in rows.columns:
        file_paths = [path for (path,) in rows.select(FILE_COLUMN).distinct().collect()]
        check_files(rows.sparkSession, file_paths, TABLE_SCHEMAS[table])
    return rows.drop(FILE_COLUMN)


def _stage_new_files(
    spark: SparkSession,
    path: str,
    table: str,
    staged_versions: VersionFolders,
    n_files: int,
) -> None:
    """Validate and stage the source files that are not listed in an earlier version's manifest."""
    new_files_df = Location(spark, path).files()
    if manifest_paths := [
        f"{staged_versions.path(version.number)}/_sources/list"
        for version in staged_versions.newest_first()
    ]:
        new_files_df = new_files_df.exceptAll(
            spark.read.schema(new_files_df.schema).parquet(*manifest_paths)
        )
    manifest = new_files_df.toArrow()
    if manifest_paths and not manifest.num_rows:
        return
    file_paths = manifest["path"].to_pylist()
    check_files(spark, file_paths, TABLE_SCHEMAS[table])
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
    if manifest_paths:
        df = df.where(col("_metadata.file_path").isin(file_paths))

    def write_version(version_dir: str) -> None:
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_files)).parquet(
            version_dir
        )
        spark.createDataFrame(manifest).coalesce(1).write.parquet(
            f"{version_dir}/_sources/list"
        )

    def compute_size_stats(number: int) -> dict:
        staged_files_df = Location(spark, staged_versions.path(number)).files()
        size_aggs = F.sum("length").alias("bytes"), F.max("length").alias(
            "largest_file"
        )
        return staged_files_df.agg(*size_aggs).first().asDict()

    staged_versions.add(write_version, describe=compute_size_stats)
