"""Binary shard files that tasks read and write directly on a file system shared by all executors.

Each task attempt writes to a unique file name and emits that name as a row. Spark commits the rows of only one
successful attempt per task, so the resulting manifest lists each shard exactly once, regardless of any orphaned
files left by a lost executor.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession


def shard_name(suffix: str) -> str:
    """Generate a unique file name for this task attempt. Names sort by partition id."""
    return f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}{suffix}"


@contextmanager
def created(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to `name` on success. `folder` must include a URI scheme."""
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    with file_system.open_output_stream(
        f"{path}/.{name}.open", compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(f"{path}/.{name}.open", f"{path}/{name}")


def open_input_file(path: str) -> pa.NativeFile:
    """Open an existing file for random-access reads. `path` must include a URI scheme."""
    file_system, path = _resolve_filesystem(path)
    return file_system.open_input_file(path)


def write_manifest(shards: DataFrame, folder: str) -> DataFrame:
    """Write the shard manifest for `folder` and return it. Each folder is write-once."""
    shards.write.parquet(f"{folder}/manifest")
    return read_manifest(shards.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


def repartition_by_shard(shards: DataFrame) -> DataFrame:
    """Range-partition by `name`, targeting one partition per row because each row represents a whole file."""
    return shards.repartitionByRange(max(shards.count(), 1), "name")


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe="/:@").replace("s3a://", "s3://", 1))
