"""A catalog database with full-table overwrites and rollback."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct
from pyspark.sql.types import StructType

from marketframe.functions.names import quoted
from marketframe.operators.columns import union_by_name
from marketframe.storage.files import Location
from marketframe.storage.keyed import UpsertTable
from marketframe.storage.scratch import unique_scratch_name, get_checkpoint_dir
from marketframe.storage.tables import VersionedTable
from marketframe.storage.versions import VersionFolders

_IDENTIFIER_PATTERN = re.compile(r"\w+", re.ASCII)
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


class Database:
    """Open the database ``name``, creating it if it does not exist.

    Each table is a ``VersionedTable`` in a directory under ``location``, which defaults to the
    database's catalog location. The catalog points to the current version, so SQL users see a
    regular table and never a partial write. Each version also records its catalog metadata, so
    opening a database restores any entries missing after an interrupted job or a lost catalog.
    """

    def __init__(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.name = _normalize_identifier(name)
        create_sql = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)"
        if location is None:
            spark.sql(create_sql, [self.name])
            location = unquote(spark.catalog.getDatabase(self.name).locationUri)
        else:
            # The catalog and the writer resolve relative paths against different directories.
            location = Location(spark, location).absolute()
            spark.sql(f"{create_sql} LOCATION ?", [self.name, location])
        self.location = location.rstrip("/")
        for dir_name in self._published():
            self._publish(dir_name)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Database:
        """Create a database in the checkpoint directory, for jobs that do not specify one."""
        name = unique_scratch_name()
        return cls(spark, name, f"{get_checkpoint_dir(spark)}/{name}")

    def qualified(self, table: str) -> str:
        """Return the database-qualified name of ``table``."""
        return f"{self.name}.{_normalize_identifier(table)}"

    def path(self, name: str) -> str:
        """Return the directory of a table, model or stream."""
        return f"{self.location}/{_normalize_identifier(name)}"

    def table(self, table: str) -> DataFrame:
        """Read a table from the catalog."""
        return self.spark.table(self.qualified(table))

    def versioned(self, table: str) -> VersionedTable:
        """Return the ``VersionedTable`` that holds all saved versions of ``table``."""
        return VersionedTable(self.spark, self.path(table))

    def keyed(
        self,
        table: str,
        key: Sequence[str],
        rank: Sequence[str] = (),
        *,
        time: str | None = None,
    ) -> UpsertTable:
        """Return an ``UpsertTable`` stored in this database's directory."""
        return UpsertTable(self.spark, self.path(table), key, rank, time=time)

    def save(
        self, table: str, df: DataFrame, description: str, *, tag: str | None = None
    ) -> DataFrame:
        """Overwrite a table's rows, schema and description, and return the saved table.

        If the current version already has ``tag``, the write is skipped and ``df`` is not computed.
        """
        self._store(
            table,
            df,
            {
                "column": None,
                "descriptions": {_normalize_identifier(table): description},
            },
            tag,
        )
        return self.table(table)

    def save_parts(
        self,
        prefix: str,
        df: DataFrame,
        column: str,
        descriptions: Mapping[str, str],
        *,
        tag: str | None = None,
    ) -> DataFrame:
        """Partition ``df`` by ``column`` and save the partitions as tables ``<prefix>_<value>``.

        Each value in ``descriptions`` gets a table, which is empty if no rows match. All tables
        are written in one pass, so they always come from the same run. Returns the union of the
        saved tables, with ``column`` last.
        """
        table_descriptions = {
            _normalize_identifier(f"{prefix}_{value}"): text
            for value, text in descriptions.items()
        }
        metadata = {
            "column": column,
            "values": list(descriptions),
            "descriptions": table_descriptions,
        }
        self._store(prefix, df, metadata, tag)
        return self._read_back(metadata)

    def restore(self, table: str, version: int) -> DataFrame:
        """Restore an earlier version's rows, schema and description as a new version.

        Tables saved together are rolled back together, whether ``table`` names one of them or
        their prefix. Returns the named table, or the union of all of them for a prefix.
        """
        matching_dirs = (
            name
            for name, tables in self._published().items()
            if _normalize_identifier(table) in tables
        )
        dir_name = next(matching_dirs, table)
        versioned_table = self.versioned(dir_name)
        target_version = versioned_table.versions.get(version)
        self._write(
            dir_name,
            versioned_table.read(version),
            target_version.details,
            target_version.tag,
        )
        self._publish(dir_name)
        return (
            self._read_back(target_version.details)
            if dir_name == table
            else self.table(table)
        )

    def description(self, table: str) -> str:
        """Return a table's description from the catalog."""
        return self.spark.catalog.getTable(self.qualified(table)).description

    def describe(self, table: str) -> DataFrame:
        """Return one row per column with its type, row count, null count and table description."""
        df = self.table(table)
        column_stats = [
            struct(
                lit(name).alias("column_name"),
                lit(ordinal).alias("ordinal"),
                lit(data_type).alias("data_type"),
                count("*").alias("row_count"),
                count_if(isnull(quoted(name))).alias("null_count"),
            )
            for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(array(*column_stats).alias("columns")).select(
            lit(_normalize_identifier(table)).alias("table_name"),
            inline("columns"),
            lit(self.description(table)).alias("description"),
        )

    def save_model(self, name: str, model: PipelineModel) -> None:
        """Save a fitted pipeline as the latest version of model ``name``."""
        VersionFolders(Location(self.spark, self.path(name))).add(model.save)

    def load_model(self, name: str, version: int | None = None) -> PipelineModel:
        """Load a saved pipeline, defaulting to the latest version."""
        versions = VersionFolders(Location(self.spark, self.path(name)))
        return PipelineModel.load(versions.path(versions.get(version).number))

    def _require_ours(self, table: str) -> None:
        """Raise if ``table`` is a view or a managed table, whose files Spark would delete."""
        name = self.qualified(table)
        catalog = self.spark.catalog
        if catalog.tableExists(name) and catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} was not saved by this library; refusing to replace it"
            )

    def _store(
        self, dir_name: str, df: DataFrame, metadata: dict, tag: str | None
    ) -> None:
        """Write a new version unless the current one has ``tag``, then update the catalog."""
        if tag is None or not self.versioned(dir_name).has_tag(tag):
            self._write(dir_name, df, metadata, tag)
        self._publish(dir_name)

    def _write(
        self, dir_name: str, df: DataFrame, metadata: dict, tag: str | None
    ) -> None:
        for table in metadata["descriptions"]:
            self._require_ours(table)
        partition_cols = [metadata["column"]] if metadata["column"] else []
        # Allow one open file per partition so tasks can skip sorting by the partition column. The
        # limit is never reset, because that would break a write planned in another thread.
        if partition_cols and int(
            df.sparkSession.conf.get(_MAX_FILE_WRITERS_KEY)
        ) <= len(metadata["values"]):
            df.sparkSession.conf.set(_MAX_FILE_WRITERS_KEY, len(metadata["values"]) + 1)
        self.versioned(dir_name).save(
            df, partition_by=partition_cols, tag=tag, details=metadata
        )

    def _published(self) -> dict[str, list[str]]:
        """Map each directory whose current version has catalog metadata to its table names."""
        dir_names = filter(
            _IDENTIFIER_PATTERN.fullmatch,
            Location(self.spark, self.location).children(),
        )
        current_versions = {
            name: self.versioned(name).versions.current() for name in dir_names
        }
        return {
            name: list(version.details["descriptions"])
            for name, version in current_versions.items()
            if version and "descriptions" in version.details
        }

    def _publish(self, dir_name: str) -> None:
        """Register a directory's current version in the catalog."""
        versioned_table = self.versioned(dir_name)
        version = versioned_table.versions.get()
        path = versioned_table.versions.path(version.number)
        partition_col = version.details["column"]
        schema = StructType(
            [field for field in versioned_table.schema() if field.name != partition_col]
        )
        partition_paths = [
            f"{path}/{partition_col}={value}"
            for value in version.details.get("values", ())
        ]
        table_descriptions = version.details["descriptions"].items()
        for (table, description), table_path in zip(
            table_descriptions, partition_paths or [path]
        ):
            self._register(
                table,
                Location(self.spark, table_path),
                schema.toNullable(),
                description,
            )

    def _register(
        self, table: str, location: Location, schema: StructType, description: str
    ) -> None:
        """Create or update an external table. Schema changes drop and recreate it, keeping files."""
        name, sql = self.qualified(table), self.spark.sql
        location.make_folder()
        if self.spark.catalog.tableExists(name):
            table_info = json.loads(sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])
            if unquote(table_info.get("location", "")) == location.absolute():
                return
            self._require_ours(table)
            if self.table(table).schema == schema:
                sql("ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [name, location.path])
                sql("COMMENT ON TABLE IDENTIFIER(?) IS ?", [name, description])
                return
            sql("DROP TABLE IDENTIFIER(?)", [name])
        self.spark.catalog.createTable(
            name, location.path, "parquet", schema, description
        )

    def _read_back(self, metadata: dict) -> DataFrame:
        dfs = map(self.table, metadata["descriptions"])
        if not metadata["column"]:
            return next(dfs)
        values = map(lit, metadata["values"])
        return union_by_name(
            df.withColumn(metadata["column"], v) for df, v in zip(dfs, values)
        )


def _normalize_identifier(name: str) -> str:
    """Validate and lowercase a catalog identifier. It must also be safe as a directory name."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} may hold only letters, digits and underscores")
    return name.lower()
