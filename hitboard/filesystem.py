"""File and directory helpers for any Hadoop-compatible file system available to Spark.

Caller-supplied paths are never deleted. Deletion is limited to randomly named directories that
this module generated in the running application.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_scheme_supported(spark: SparkSession, path: str) -> bool:
    """Whether a file system is installed for the path's scheme; true for a path without one."""
    try:
        _get_fs_and_path(spark, path)
    except Py4JJavaError as error:
        if not re.search(
            "UnsupportedFileSystemException|ClassNotFoundException",
            error.java_exception.toString(),
        ):
            raise
        return False
    return True


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file or a non-empty directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it is missing and return its percent-encoded URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted, non-hidden names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``FileExistsError`` if the target exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    target_path = _get_fs_and_path(spark, target)[1]
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically by writing a staging file and renaming it."""
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, staging_path, path)


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory under ``parent`` that is deleted when the application exits."""
    path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new temporary directory under ``parent`` and delete it when the context exits."""
    path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


class ManagedFolder:
    """A uniquely named directory under ``parent``. Only the owning instance can delete its contents."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove_all_but(self, names_to_keep: Collection[str]) -> None:
        """Delete everything except the named subdirectories, or the whole directory if none are given."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        if not names_to_keep:
            fs.delete(hadoop_path, True)
            return
        for status in fs.listStatus(hadoop_path):
            if status.getPath().getName() not in names_to_keep:
                fs.delete(status.getPath(), True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
