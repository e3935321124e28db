"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, xxhash64


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_temporary = False

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._path)

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._file_system.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a new directory that is deleted recursively when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        self._file_system.deleteOnExit(self._path)
        self._is_temporary = True

    def remove_temporary_folder(self) -> None:
        """Delete the directory created by ``make_temporary_folder`` without waiting for exit."""
        if not self._is_temporary:
            raise PermissionError(f"{self.path} was not created by this run")
        self._file_system.delete(self._path, True)

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self._path.suffix(f".{uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._path):
            raise OSError(f"could not create {self.path}")

    def files(self) -> DataFrame:
        """List data files recursively, with their ``path``, ``length`` and ``modificationTime``."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        path = col("_metadata.file_path").alias("path")
        return reader.load(self.path).select(path, "length", "modificationTime")

    def fingerprint(self) -> str:
        """Return a fingerprint of the data files under this path.

        It changes when a file is added, removed or replaced, even by one of the same size.
        """
        file_hash = xxhash64("path", "length", "modificationTime")
        file_count, combined_hash = (
            self.files().agg(count("*"), bit_xor(file_hash)).first()
        )
        return f"{self.path}:{file_count}:{combined_hash}"
