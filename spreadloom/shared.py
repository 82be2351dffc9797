"""Shared storage utilities for intermediate data that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), optional only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = f"file:{tempfile.mkdtemp(prefix='spreadloom-')}"
        fs, path = locate(spark, root)
        fs.deleteOnExit(path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory on shared storage that is deleted when the application exits."""
    scratch_dir = (
        f"{get_shared_root(spark).rstrip('/')}/spreadloom-{purpose}-{uuid.uuid4().hex}"
    )
    fs, path = locate(spark, scratch_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that multiple consumers do not recompute it."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame with ``materialize``, then clean up its upstream shuffle files.

    Otherwise they stay on disk until the next garbage collection, while later steps add more.
    """
    checkpointed_df = materialize(rows)
    source_rdd = rows.rdd
    # The cleaner only traverses resolved dependencies; getNumPartitions() forces resolution.
    source_rdd.getNumPartitions()
    source_rdd.cleanShuffleDependencies()
    return checkpointed_df


def spool(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet, which is smaller at scale and allows column pruning.

    Iterative joins must use this instead of ``materialize``. A checkpoint inherits its plan's size
    estimate, whose digit count multiplies on each iteration until planning takes longer than the job.
    """
    output_dir = f"{create_scratch_dir(rows.sparkSession, purpose)}/rows"
    rows.write.parquet(output_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = locate(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same file system."""
    fs, target_path = locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(locate(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def write_text_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Atomically write or replace a small text file by renaming a temporary file into place."""
    fs, path = locate(spark, location)
    _, temp_path = locate(spark, f"{location}.{uuid.uuid4().hex}.tmp")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, path):
        # On HDFS, renaming over an existing file requires FileContext with the OVERWRITE option.
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(temp_path, path, options)


def read_note(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, path = locate(spark, location)
    if not fs.exists(path):
        return None
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def folder_bytes(spark: SparkSession, directory: str) -> int:
    fs, path = locate(spark, directory)
    return fs.getContentSummary(path).getLength()


def locate(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return a location's Hadoop FileSystem and Path, using the same config as Spark's readers."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
