"""Resolve directories for direct access from Python tasks, the same way Spark resolves them.

Spark resolves a path with no scheme against Hadoop's default file system, while ``pyarrow.fs``
treats it as local. Every path is therefore resolved through Hadoop first, which applies its default
file system and mount points.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

from spreadloom.shared import locate

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


class ExecutorFolder(NamedTuple):
    file_system: fs.FileSystem
    path: str


def arrow_uri(hadoop_uri: str) -> str:
    """Convert a fully qualified Hadoop URI to the equivalent Arrow URI."""
    parts = urlsplit(hadoop_uri)
    if parts.scheme not in _ARROW_SCHEMES:
        raise ValueError(
            f"Python tasks cannot open {hadoop_uri}; use one of {[*_ARROW_SCHEMES]}"
        )
    return f"{_ARROW_SCHEMES[parts.scheme]}://{parts.netloc}{parts.path}"


def resolve_executor_folder(spark: SparkSession, folder: str) -> ExecutorFolder:
    """Resolve a Spark path to an Arrow file system and path that Python tasks can use."""
    hadoop_fs, path = locate(spark, folder)
    resolved = (
        hadoop_fs.resolvePath(path)
        if hadoop_fs.exists(path)
        else hadoop_fs.makeQualified(path)
    )
    return ExecutorFolder(
        *fs.FileSystem.from_uri(arrow_uri(resolved.toUri().toASCIIString()))
    )


@contextmanager
def writing_to(
    spark: SparkSession, folder: str
) -> Iterator[Callable[[], ExecutorFolder]]:
    """Create a directory and yield a function that tasks call to access it within the block.

    The function raises unless it finds a marker file created through Hadoop. This prevents tasks
    from writing to a directory with the same name on local disk or in another storage system.
    """
    marker_name = f".probe-{uuid.uuid4().hex}"
    hadoop_fs, marker_path = locate(spark, f"{folder}/{marker_name}")
    hadoop_fs.create(marker_path).close()
    try:
        resolved = resolve_executor_folder(spark, folder)

        def get_verified_folder() -> ExecutorFolder:
            if not resolved.file_system.get_file_info(
                f"{resolved.path}/{marker_name}"
            ).is_file:
                raise OSError(f"{folder} is not on storage that all executors share")
            return resolved

        yield get_verified_folder
    finally:
        hadoop_fs.delete(marker_path, False)
