"""Directory and JSON manifest utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def delete(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def commit_path(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or directory to its final path, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, staging_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def write_manifest(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def publish_manifest(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically create a small JSON file, so readers never see a partial write."""
    parent_dir, _, name = path.rpartition("/")
    staging_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    write_manifest(spark, staging_path, content)
    commit_path(spark, staging_path, path)


def read_manifest(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
