"""Truncate lineage by materializing DataFrames in the cluster's shared checkpoint directory.

A materialized table survives executor loss and gives the optimiser accurate size statistics.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tastegrid.plans.session import session_defaults
from tastegrid.sources import files
from tastegrid.sources.tables import write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Without this, shuffle files remain until garbage collection and long loops fill the local disks.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_result_dirs: ContextVar[list[str]] = ContextVar("result_folders")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It may be unset only in local mode, which falls back to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tastegrid-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/tastegrid-{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame and read it back. Its files persist unless in :func:`temporary_results`."""
    path = new_scratch_path(frame.sparkSession, "table")
    _result_dirs.get([]).append(path)
    return write_table(frame, path)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files backing the DataFrames materialized within the ``with`` block.

    Save any results you need before exiting. Outputs such as saved models are not affected.
    """
    paths = []
    token = _result_dirs.set(paths)
    try:
        yield
    finally:
        _result_dirs.reset(token)
        for path in paths:
            files.delete(spark, path)


class Scratch:
    """Context manager that stores a computation's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: set[str] = set()
        self._tables: dict[DataFrame, str] = {}
        self._settings = ExitStack()

    def __enter__(self) -> Scratch:
        self._settings.enter_context(
            session_defaults(self._spark, SHUFFLE_CLEANUP_CONF)
        )
        return self

    def __exit__(self, *_) -> None:
        self._settings.close()
        for path in self._folders:
            files.delete(self._spark, path)

    def folder(self) -> str:
        """Return a new scratch path and register it for cleanup."""
        path = new_scratch_path(self._spark, "scratch")
        self._folders.add(path)
        return path

    def table(self, frame: DataFrame, *partition_by: str) -> DataFrame:
        """Write a DataFrame to a scratch table and read it back."""
        path = self.folder()
        df = write_table(frame, path, *partition_by)
        self._tables[df] = path
        return df

    def keep(self, df: DataFrame) -> DataFrame:
        """Retain a table after exit, with the same lifetime as one from :func:`materialize`."""
        path = self._tables.pop(df)
        self._folders.remove(path)
        _result_dirs.get([]).append(path)
        return df

    def release(self, df: DataFrame | None) -> None:
        """Delete a superseded table early. Tables this scratch space does not own are ignored."""
        if path := self._tables.pop(df, None):
            self._folders.remove(path)
            files.delete(self._spark, path)
