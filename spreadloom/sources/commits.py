"""Commit log that tracks which directories make up a versioned table.

Every change is a regular Spark write to a new directory, called a *commit*. It becomes visible once
it has a log entry: a small numbered JSON file listing all commits in that version. Every few
versions the entry is copied to a checkpoint. Readers start at the checkpoint and look up later
entries by name, so no directory listing is needed and the time to open a table does not grow with
its history.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from spreadloom.errors import ConcurrentWriteError
from spreadloom.shared import folder_bytes, matching_paths, read_note, write_text_atomic

FULL = "full"
APPEND = "append"
REPLACE = "replace"

_CHECKPOINT_INTERVAL = 10


class Commit(NamedTuple):
    number: int
    kind: str
    name: str
    n_bytes: int = 0


class TableVersion(NamedTuple):
    """A snapshot of a table's commits, oldest first. Version 0 means it was never written."""

    number: int = 0
    commits: Sequence[Commit] = ()
    schema: StructType | None = None

    def next_commit(self, kind: str) -> Commit:
        """Create the next commit, uniquely named to avoid collisions with failed writes."""
        number = self.number + 1
        return Commit(number, kind, f"{number:08d}-{kind}-{uuid.uuid4().hex[:12]}")


class CommitLog:
    """The version history of the table at a given path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._known: TableVersion | None = None

    def current(self) -> TableVersion:
        version = self._known or self._read("checkpoint") or TableVersion()
        while next_version := self.version(version.number + 1):
            version = next_version
        self._known = version
        return version

    def version(self, number: int) -> TableVersion | None:
        return self._read(f"{number:08d}")

    def record(
        self, kept: Sequence[Commit], commit: Commit, schema: StructType
    ) -> TableVersion:
        """Publish a new version made up of the ``kept`` commits and an already written commit."""
        if self.version(commit.number):
            raise ConcurrentWriteError(
                f"another job changed {self.path} during this write"
            )
        n_bytes = folder_bytes(self.spark, f"{self.path}/{commit.name}")
        version = TableVersion(
            commit.number, [*kept, commit._replace(n_bytes=n_bytes)], schema
        )
        commits = [c._asdict() for c in version.commits]
        text = json.dumps(
            dict(number=commit.number, commits=commits, schema=schema.jsonValue())
        )
        write_text_atomic(self.spark, self._location(f"{commit.number:08d}"), text)
        if commit.number % _CHECKPOINT_INTERVAL == 0:
            write_text_atomic(self.spark, self._location("checkpoint"), text)
        self._known = version
        return version

    def superseded(self) -> list[str]:
        """List directories the current version no longer uses, including those of failed writes."""
        version = self.current()
        active_names = {commit.name for commit in version.commits}
        commit_dirs = matching_paths(self.spark, f"{self.path}/[0-9]*-*")
        names_by_dir = {
            commit_dir: commit_dir.rsplit("/", 1)[1] for commit_dir in commit_dirs
        }
        return [
            commit_dir
            for commit_dir, name in names_by_dir.items()
            if name not in active_names and int(name.split("-")[0]) <= version.number
        ]

    def _read(self, entry_name: str) -> TableVersion | None:
        if (text := read_note(self.spark, self._location(entry_name))) is None:
            return None
        entry = json.loads(text)
        commits = [Commit(**commit_fields) for commit_fields in entry["commits"]]
        return TableVersion(
            entry["number"], commits, StructType.fromJson(entry["schema"])
        )

    def _location(self, entry_name: str) -> str:
        return f"{self.path}/_log/{entry_name}.json"
