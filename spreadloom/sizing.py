"""Scale partition counts with data size to keep per-task memory bounded.

Spark sizes tasks by compressed bytes. Time series compress to about three bytes per value, but use
a hundred times that in a task that pivots and repeatedly sorts them. Tables that are small relative
to the cluster keep Spark's default partitioning. None of this affects results.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from spreadloom.shared import folder_bytes

TASK_BYTES_SETTING = "spark.spreadloom.taskBytes"

_DEFAULT_TASK_BYTES = 4 << 20
_MAX_SAMPLED_FILES = 16
_BYTES_PER_VALUE = 3
_SAMPLES_PER_TASK = 100


def estimate_stored_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's input files from an evenly spaced sample."""
    files = [] if df.isStreaming else sorted(df.inputFiles())
    if not files:
        return 0
    sampled_files = files[:: math.ceil(len(files) / _MAX_SAMPLED_FILES)]
    sampled_bytes = sum(
        folder_bytes(df.sparkSession, unquote(file)) for file in sampled_files
    )
    return sampled_bytes * len(files) // len(sampled_files)


def is_large(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether ``n_bytes`` of stored data needs more than one task per core."""
    return _task_count(spark, n_bytes) is not None


def spread(df: DataFrame, n_bytes: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for ``n_bytes`` of stored data.

    The partition count is explicit so that adaptive query execution does not coalesce it. This
    replaces the shuffle that the next operation on these keys would need anyway.
    """
    num_tasks = _task_count(df.sparkSession, n_bytes)
    return df.repartition(num_tasks, *keys) if num_tasks else df


def build_skewed_key_filter(values: DataFrame, *keys: str) -> Column | None:
    """Return a predicate matching keys too large for one task, or None if there are none.

    Skew is detected from a sample of about 100 rows per task, so at most one key per task is found.
    """
    fraction = min(
        1.0, _SAMPLES_PER_TASK * _BYTES_PER_VALUE / _get_task_bytes(values.sparkSession)
    )
    key_hash = xxhash64(*keys)
    counts = values.select(*keys).sample(fraction, seed=0).groupBy(key_hash).count()
    skewed_hashes = [
        key for key, _ in counts.filter(col("count") > _SAMPLES_PER_TASK).collect()
    ]
    return key_hash.isin(skewed_hashes) if skewed_hashes else None


def read_in_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read files in splits small enough to be aggregated in memory.

    A scan takes its split size from the session that created it, so it is created in a separate
    session and shared through a global temp view. The caller's other scans are unaffected.
    """
    df = read(spark)
    num_tasks = _task_count(spark, estimate_stored_bytes(df))
    if not num_tasks:
        return df
    scan_session = spark.newSession()
    view_name = f"spreadloom_{uuid.uuid4().hex}"
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    scan_session.conf.set("spark.sql.files.minPartitionNum", num_tasks)
    read(scan_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _task_count(spark: SparkSession, n_bytes: int) -> int | None:
    """Return the task count as a multiple of the core count, or None if one wave is enough."""
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = math.ceil(n_bytes / (_get_task_bytes(spark) * num_cores))
    return num_waves * num_cores if num_waves > 1 else None


def _get_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
