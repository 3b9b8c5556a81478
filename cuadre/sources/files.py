"""Marker file and directory helpers for any Hadoop-compatible file system that Spark writes to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# On these stores, uploads are atomic but a rename is a copy followed by a delete.
_OBJECT_STORES = {"s3", "s3a", "gs"}


class NotWrittenError(FileNotFoundError):
    """Raised when a table, release or model is read before it has been written."""


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically, so readers see either the old or the new content."""
    fs, target = _resolve_hadoop_path(spark, path)
    if fs.getUri().getScheme() in _OBJECT_STORES:
        _upload(fs, target, text)
        return
    temp_path = target.suffix(f".{uuid.uuid4().hex}.draft")
    _upload(fs, temp_path, text)
    if not fs.rename(temp_path, target):
        _rename_with_overwrite(spark, fs, temp_path, target)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory to a path that does not exist yet."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, with scheme and authority, as Spark would resolve it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named directory under ``parent`` and delete it on exit."""
    path = f"{parent.rstrip('/')}/transient-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file":
        # Skip checksums, since a local file and its checksum file cannot be replaced atomically.
        fs = fs.getRawFileSystem()
    return fs, hadoop_path


def _upload(system, hadoop_path, text: str) -> None:
    stream = system.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def _rename_with_overwrite(spark: SparkSession, system, source, target) -> None:
    """Rename using ``FileContext``, which HDFS requires to overwrite an existing file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(system.getUri(), system.getConf())
    context.rename(source, target, options)
