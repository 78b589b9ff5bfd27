"""Helpers for small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import os
import posixpath
import uuid
from typing import Any

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, target = resolve_path(spark, path)
    return filesystem.exists(target)


def make_directory(spark: SparkSession, path: str) -> None:
    filesystem, target = resolve_path(spark, path)
    filesystem.mkdirs(target)


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, source = resolve_path(spark, path)
    stream = filesystem.open(source)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    filesystem, target = resolve_path(spark, path)
    return filesystem.getContentSummary(target).getLength()


def get_modification_time(spark: SparkSession, path: str) -> float:
    """Return a file's last modification time in epoch seconds."""
    filesystem, target = resolve_path(spark, path)
    return filesystem.getFileStatus(target).getModificationTime() / 1000


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    filesystem, directory = resolve_path(spark, path)
    entries = filesystem.listStatus(directory) if filesystem.exists(directory) else []
    return sorted(entry.getPath().getName() for entry in entries)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a text file, raising ``FileExistsError`` if it already exists.

    Only one concurrent writer succeeds. This relies on rename (HDFS) or hard linking (local and
    NFS) failing when the target exists. Object stores that implement rename as a copy support
    only one writer at a time.
    """
    filesystem, target = resolve_path(spark, path)
    _, temp_path = resolve_path(spark, f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    try:
        if filesystem.getUri().getScheme() == "file":
            os.link(
                *(
                    filesystem.makeQualified(p).toUri().getPath()
                    for p in (temp_path, target)
                )
            )
        elif filesystem.exists(target) or not filesystem.rename(temp_path, target):
            raise FileExistsError(path)
    finally:
        filesystem.delete(temp_path, False)
