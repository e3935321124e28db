"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Mapping
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from marketframe.storage.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maps each ``materialize`` result to its directory. Only these directories can be released.
_SCRATCH_DIRS: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="marketframe-"))
    return context.getCheckpointDir()


def unique_scratch_name() -> str:
    """Generate a unique name for a scratch directory or database."""
    return f"marketframe_{uuid4().hex}"


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to the checkpoint directory and read it back, for plans that reuse it.

    Unlike a cache, the copy survives executor loss, and later scans benefit from column pruning.
    It is deleted when the application exits. ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    scratch_dir = Location(
        spark, f"{get_checkpoint_dir(spark)}/{unique_scratch_name()}"
    )
    scratch_dir.make_temporary_folder()
    path = f"{scratch_dir.path}/rows"
    df.write.options(**options or {}).parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _SCRATCH_DIRS[materialized_df] = scratch_dir
    return materialized_df


def release(materialized_df: DataFrame) -> None:
    """Delete the files of a ``materialize`` result early. It must not be read afterwards."""
    _SCRATCH_DIRS.pop(materialized_df).remove_temporary_folder()
