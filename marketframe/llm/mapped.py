"""Read-only arrays stored as Arrow files in shared storage and memory-mapped by tasks.

Files on a mounted file system are mapped directly, so all workers on a machine share one copy.
Files on HDFS or an object store cannot be mapped, so PyArrow reads them into a buffer instead.
"""

import re
from collections.abc import Mapping
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from marketframe.storage.files import Location
from marketframe.storage.scratch import unique_scratch_name, get_checkpoint_dir


def create_model_dir(spark: SparkSession, path: str | None = None) -> str:
    """Create ``path``, or by default a shared temporary directory for the application's lifetime."""
    if path:
        model_dir = Location(spark, path)
        model_dir.make_folder()
    else:
        model_dir = Location(
            spark, f"{get_checkpoint_dir(spark)}/{unique_scratch_name()}"
        )
        model_dir.make_temporary_folder()
    return model_dir.absolute()


def save_arrays(directory: str, arrays: Mapping[str, np.ndarray]) -> str:
    """Write ``arrays`` to a new Arrow file and return its path.

    File names are unique, so a retried task never overwrites another attempt's output.
    """
    path = f"{directory}/{uuid4().hex}.arrow"
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(a)], a)
            for name, a in arrays.items()
        }
    )
    file_system, fs_path = _resolve(path)
    with file_system.open_output_stream(fs_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    return path


def mmap_arrays(path: str) -> dict[str, np.ndarray]:
    """Load a file's arrays as zero-copy views, memory-mapping the file if it is local."""
    file_system, fs_path = _resolve(path)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with (
        pa.memory_map(fs_path) if is_local else file_system.open_input_file(fs_path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
