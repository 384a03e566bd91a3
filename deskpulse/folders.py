"""Helpers for directories and small files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, in the format that Spark's file sources report."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.isFile(path)


def list_child_names(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    filesystem, path = resolve_path(spark, location)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file as UTF-8 text."""
    filesystem, path = resolve_path(spark, location)
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small file by writing to a temporary path and renaming it, so readers never see a partial write."""
    filesystem, temp_path = resolve_path(spark, f"{location}.{uuid.uuid4().hex}")
    with closing(filesystem.create(temp_path, False)) as stream:
        stream.write(text.encode())
    filesystem.rename(temp_path, resolve_path(spark, location)[1])
