"""Shared scratch space for intermediate results that must survive the loss of an executor."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fareloom.sources import files
from fareloom.sources.tables import write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_TEMP_PATHS: ContextVar[list[str]] = ContextVar("short_lived")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting, because its one machine sees its own disk. It
    gets a temporary folder that lasts until the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fareloom-")
        file_system, path = files.resolve(spark, f"file:{checkpoint_dir}")
        file_system.deleteOnExit(path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory in the shared directory. It is deleted on application exit."""
    location = files.join_path(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")
    file_system, path = files.resolve(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _TEMP_PATHS.get([]).append(location)
    return location


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block."""
    scratch_dirs: list[str] = []
    token = _TEMP_PATHS.set(scratch_dirs)
    try:
        yield
    finally:
        _TEMP_PATHS.reset(token)
        for location in scratch_dirs:
            file_system, path = files.resolve(spark, location)
            file_system.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but as Parquet, which suits results as large as the trips table."""
    return write_table(
        df, files.join_path(create_scratch_folder(df.sparkSession, prefix), "rows")
    )
