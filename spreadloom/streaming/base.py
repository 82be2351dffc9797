"""Base classes for the streaming jobs.

The jobs use no watermarks, because a correction can arrive months after the original value and
late rows must never be dropped. Each micro-batch ends in atomic, idempotent writes. Combined with
the stream's checkpoint, this gives exactly-once results across restarts.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spreadloom.shared import matching_paths, move
from spreadloom.sources.inputs import SCHEMAS
from spreadloom.sources.workspace import Workspace

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A job that reads one input table as a stream and stores its result in a workspace."""

    name: ClassVar[str]
    source: ClassVar[str]
    keys: ClassVar[Sequence[str]] = ()

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace
        self.table = workspace.table(f"{self.name}/result", self.keys)

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""
        return self.table.read()

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the job on any stream with the source table's columns.

        State never expires and must stay off the heap, so the state store defaults to RocksDB
        unless the session configures another. A query copies the session config on startup, so
        these defaults are unset again afterwards.
        """
        writer = self.writer(stream_df).option(
            "checkpointLocation", self.workspace.path(f"{self.name}/checkpoint")
        )
        if trigger:
            writer = writer.trigger(**trigger)
        conf = self.workspace.spark.conf
        missing_keys = [
            key for key in _ROCKSDB_STATE_SETTINGS if conf.get(key, None) is None
        ]
        for key in missing_keys:
            conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
        try:
            return writer.start()
        finally:
            for key in missing_keys:
                conf.unset(key)

    def follow(self, input_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a directory of Parquet files as a stream, using the source table's schema."""
        reader = self.workspace.spark.readStream.schema(SCHEMAS[self.source])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(input_dir)

    def drain(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process all new files in a directory, then stop."""
        self.start(
            self.follow(input_dir, files_per_batch), availableNow=True
        ).awaitTermination()

    def backfill(
        self, df: DataFrame, split_by: Sequence[str], num_splits: int = 3
    ) -> DataFrame:
        """Replay a whole table through the job and return the result.

        The rows are hash-partitioned on ``split_by`` in a single pass, so they arrive out of time
        order. The job stops after each split and resumes from its checkpoint for the next.
        """
        input_dir = self.workspace.path(f"{self.name}/inbox")
        split_id = pmod(xxhash64(*split_by), lit(num_splits))
        staging_dir = self.workspace.path(f"{self.name}/deliveries-{uuid.uuid4().hex}")
        df.withColumn("_delivery", split_id).write.parquet(
            staging_dir, partitionBy="_delivery"
        )
        spark = self.workspace.spark
        partition_glob = f"{staging_dir}/_delivery=*"
        if not matching_paths(spark, partition_glob):
            df.write.parquet(f"{staging_dir}/_delivery=0")
        for partition_dir in matching_paths(spark, partition_glob):
            move(spark, partition_dir, f"{input_dir}/{uuid.uuid4().hex}")
            self.drain(f"{input_dir}/*")
        return self.read()


class RecomputedView(StreamJob):
    """A materialized view where one late row can change many, as in a fill or a rolling window.

    Each micro-batch is reduced to the rows that can still affect the result and appended to a
    history table, ``evidence``. The affected keys are then recomputed from their history with the
    same operators as in batch mode. A micro-batch reads only the history files of its own panels
    and writes only the rows of its keys.
    """

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.evidence = workspace.indexed(f"{self.name}/evidence")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Convert source rows to the schema of the history table."""
        return stream_df

    @abstractmethod
    def fold(self, df: DataFrame) -> DataFrame:
        """Reduce to at most one row per series and day, regardless of row order or duplicates."""

    @abstractmethod
    def derive(self, history_df: DataFrame) -> DataFrame:
        """Compute the result for the keys in ``history_df``, which may span several batches."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self.prepare(stream_df).writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, _batch_id: int) -> None:
        keys_df = (
            self.evidence.append(self.fold(batch_df)).select(*self.keys).distinct()
        )
        history_df = self.evidence.read_keys(keys_df).join(
            keys_df, list(self.keys), "left_semi"
        )
        self.table.renew(self.derive(history_df), keys_df)
        self.evidence.compact(self.fold)
