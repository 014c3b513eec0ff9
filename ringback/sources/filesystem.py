"""File system operations that Spark has no API for, using the session's Hadoop file systems."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified, percent-encoded URI that resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_arrow_path(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path that a Python task uses to access ``path``."""
    return resolve_arrow_uri(qualify_path(spark, path))


def resolve_arrow_uri(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Spark-style URI."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def move_idempotent(file_system: FileSystem, source: str, target: str) -> None:
    """Move a file from within a task, unless an earlier task attempt already moved it."""
    try:
        file_system.move(source, target)
    except FileNotFoundError:
        if not file_system.get_file_info(target).is_file:
            raise


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted basenames of the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Atomically create a one-line marker file. A file stream would skip an empty file."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}"
    create_file(spark, temp_path, b"\n")
    rename(spark, temp_path, path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; fail if the target exists."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"cannot rename {source} to {target}")


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file; fail if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def create_folder(spark: SparkSession, folder: str, exist_ok: bool = False) -> None:
    """Create an empty folder; fail if it already exists, unless ``exist_ok`` is set."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not exist_ok and file_system.exists(hadoop_path):
        raise FileExistsError(folder)
    file_system.mkdirs(hadoop_path)


def folder_until_exit(spark: SparkSession, parent: str) -> str:
    """Create a scratch folder in ``parent`` that is deleted when the application exits."""
    folder = f"{parent}/scratch-{uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a temporary folder in ``parent`` and delete it when the context exits."""
    folder = f"{parent}/{prefix}-{uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        remove_managed_folder(spark, folder)


def remove_managed_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only for folders this application created and named."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)
