"""Parquet tables with version history."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketframe.storage.files import Location
from marketframe.storage.versions import VersionFolders


class VersionedTable:
    """A table whose saved versions all remain readable, each with its own schema."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.versions = VersionFolders(Location(spark, path))

    def save(
        self,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        tag: str | None = None,
        details: dict | None = None,
    ) -> int:
        """Save ``df`` as a new version and return the version number."""
        write = df.write.partitionBy(*partition_by).parquet
        commit_kwargs = {
            "schema": df.schema.json(),
            "tag": tag,
            "describe": lambda _: details or {},
        }
        return self.versions.add(write, **commit_kwargs).number

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of ``version`` (default: current). Later saves do not affect it."""
        number = self.versions.get(version).number
        return self.spark.read.schema(self.schema(number)).parquet(
            self.versions.path(number)
        )

    def schema(self, version: int | None = None) -> StructType:
        """Return the schema of ``version``, defaulting to the current version."""
        return StructType.fromJson(json.loads(self.versions.get(version).schema))

    def restore(self, version: int) -> int:
        """Roll back by saving an earlier version as a new one. Returns the new version number."""
        return self.save(self.read(version))

    def exists(self) -> bool:
        """Return whether any version has been saved."""
        return self.versions.current() is not None

    def current_version(self) -> int:
        """Return the latest version number."""
        return self.versions.get().number

    def history(self) -> list[int]:
        """Return all version numbers, oldest first."""
        return sorted(version.number for version in self.versions.newest_first())

    def has_tag(self, tag: str) -> bool:
        """Return whether the current version was saved with ``tag``."""
        current = self.versions.current()
        return current is not None and current.tag == tag
