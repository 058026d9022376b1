"""Utilities for small files and folders on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_matching_names(
    spark: SparkSession, pattern: str, last: int | None = None
) -> list[str]:
    """Return the sorted file and folder names matching a glob, optionally limited to the final `last` entries."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    start_index = 0 if last is None else max(len(matches) - last, 0)
    return [
        matches[index].getPath().getName() for index in range(start_index, len(matches))
    ]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a new file atomically by writing to a temporary file and renaming it."""
    folder, name = path.rsplit("/", 1)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes_atomically(spark, path, text.encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising `FileExistsError` if the target exists."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder that is deleted when the context exits."""
    path = create_temporary_folder(spark, parent, prefix)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
