"""The root directory in which jobs store their tables."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession

from spreadloom.shared import matching_paths, read_note, create_scratch_dir
from spreadloom.sources.commits import CommitLog
from spreadloom.sources.indexed import IndexedTable
from spreadloom.sources.saved import VersionedTable


class Workspace:
    """A directory on shared storage with one subdirectory per table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.pointer = self.path("current.json")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Workspace:
        """Create an empty temporary workspace that lasts until the application exits."""
        return cls(spark, create_scratch_dir(spark, label))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, keys: Sequence[str] = (), zone: Column | None = None
    ) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), keys, zone)

    def indexed(
        self,
        name: str,
        key: str = "panel_id",
        file_format: str = "parquet",
        order: Sequence[Column | str] = (),
    ) -> IndexedTable:
        return IndexedTable(self.spark, self.path(name), key, file_format, order)

    def edition(self) -> dict | None:
        """Read the last published exports' metadata from the pointer file, or None if absent."""
        return json.loads(read_note(self.spark, self.pointer) or "null")

    def superseded(self) -> list[str]:
        """List obsolete commit directories, across all tables, that a retention policy may remove.

        Commits used by the published exports are excluded, even if a failed job wrote newer ones.
        """
        patterns = [f"{self.folder}/{table_glob}/_log" for table_glob in ("*", "*/*")]
        log_dirs = sorted(
            path for pattern in patterns for path in matching_paths(self.spark, pattern)
        )
        logs = [
            CommitLog(self.spark, log_dir.removesuffix("/_log")) for log_dir in log_dirs
        ]
        exports = (self.edition() or {}).get("exports", {}).values()
        published = tuple(
            path.split("/")[-2] for export in exports for path in export["manifests"]
        )
        return [
            path
            for log in logs
            for path in log.superseded()
            if not path.endswith(published)
        ]
