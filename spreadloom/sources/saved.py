"""Versioned tables with atomic commits, where each change writes only the affected rows.

A failed job leaves the table unchanged, and a DataFrame read earlier stays valid across later
commits. Replaced rows remain in their files and are filtered out at read time (merge-on-read). This
module never deletes files; ``Workspace.superseded`` lists what a retention policy may remove. Each
table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit
from pyspark.sql.types import StructType

from spreadloom.errors import MissingDataError
from spreadloom.sources.commits import (
    APPEND,
    FULL,
    REPLACE,
    Commit,
    CommitLog,
    TableVersion,
)

COMPACT_AFTER = 16


class ChangeSet(NamedTuple):
    """The keys whose rows were replaced, and their current rows."""

    keys: DataFrame
    rows: DataFrame


def find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the oldest commit that is no larger than all later commits combined.

    Compacting from there at least doubles the size of the commit containing a row, so each row is
    rewritten O(log n) times and a few small changes do not trigger a rewrite of a large table.
    """
    return next(
        (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
        len(sizes) - 2,
    )


class VersionedTable:
    """A versioned Parquet table. With ``keys``, rows can be upserted without rewriting the table.

    Write methods return the newly written rows, read back from storage.

    ``zone`` is a low-cardinality bucketing expression over the keys. If set, reads shuffle only the
    rows in zones that contain replaced keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        zone: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.zone = zone
        self.log = CommitLog(spark, path)

    def exists(self) -> bool:
        return self.log.current().number > 0

    def version(self) -> int:
        return self._saved().number

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``."""
        return self._commit(self.log.current()._replace(commits=()), FULL, df)

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table."""
        return self._commit(self.log.current(), APPEND, df)

    def replace(self, df: DataFrame, cleared: DataFrame | None = None) -> DataFrame:
        """Upsert ``df``, replacing all stored rows whose key appears in ``df`` or ``cleared``."""
        if not self.keys:
            raise ValueError("only a table with keys can have rows replaced")
        return self._commit(self.log.current(), REPLACE, df, cleared)

    def renew(self, df: DataFrame, changed_keys: DataFrame | None) -> DataFrame:
        """Replace the rows for ``changed_keys`` (or all rows if it is None), then compact."""
        written_df = (
            self.overwrite(df)
            if changed_keys is None
            else self.replace(df, changed_keys)
        )
        self.compact()
        return written_df

    def read(self, *columns: Column, version: int | None = None) -> DataFrame:
        """Read the latest or given ``version``; raise ``MissingDataError`` if it does not exist.

        If ``columns`` are given, only they and the keys are selected, before any shuffle.
        """
        return self._merge(self._saved(version), columns)

    def read_if_saved(self) -> DataFrame | None:
        return self.read() if self.exists() else None

    def near(self, df: DataFrame, other_df: DataFrame) -> DataFrame:
        """Filter ``df`` to the zones present in ``other_df``; a no-op if ``zone`` is not set."""
        return df if self.zone is None else self._join_zones(df, other_df, "left_semi")

    def changes_since(self, version: int) -> ChangeSet | None:
        """Return changes after ``version``, or None if there are none or any is not a replace."""
        current = self._saved()
        delta = current._replace(
            commits=[c for c in current.commits if c.number > version]
        )
        if {commit.kind for commit in delta.commits} != {REPLACE}:
            return None
        return ChangeSet(
            self._keys(delta).select(self.keys).distinct(), self._merge(delta)
        )

    def compact(
        self, reduce_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Merge small recent commits once there are too many, shrinking them with ``reduce_fn``."""
        current = self._saved()
        if len(current.commits) <= COMPACT_AFTER:
            return
        start_index = find_compaction_start(
            [commit.n_bytes for commit in current.commits]
        )
        recent = current._replace(commits=current.commits[start_index:])
        kind, *other_kinds = {commit.kind for commit in recent.commits}
        if other_kinds or not start_index:
            self._commit(
                current._replace(commits=()), FULL, reduce_fn(self._merge(current))
            )
            return
        cleared = (
            self._keys(recent).select(self.keys).distinct() if kind == REPLACE else None
        )
        base = current._replace(commits=current.commits[:start_index])
        self._commit(base, kind, reduce_fn(self._merge(recent)), cleared)

    def _saved(self, number: int | None = None) -> TableVersion:
        version = self.log.current() if number is None else self.log.version(number)
        if not version or not version.commits:
            raise MissingDataError(f"nothing has been saved at {self.path}")
        return version

    def _commit(
        self,
        base: TableVersion,
        kind: str,
        df: DataFrame,
        cleared: DataFrame | None = None,
    ) -> DataFrame:
        commit = base.next_commit(kind)
        self._write(commit, df, cleared)
        version = self.log.record(base.commits, commit, df.schema)
        return self._merge(version._replace(commits=[commit]))

    def _merge(
        self, version: TableVersion, columns: Sequence[Column] = ()
    ) -> DataFrame:
        df = self._rows(version)
        if columns:
            df = df.select(*self.keys, *columns, "_commit")
        return self._standing(df, version).drop("_commit")

    def _standing(self, df: DataFrame, version: TableVersion) -> DataFrame:
        """Filter out rows whose key was replaced by a later commit."""
        replace_commits = [
            commit for commit in version.commits[1:] if commit.kind == REPLACE
        ]
        if not replace_commits:
            return df
        if not self.keys:
            raise ValueError(
                f"rows of {self.path} were replaced; open it with its keys"
            )
        replaced_keys = self._keys(version._replace(commits=replace_commits))
        latest_commits = replaced_keys.groupBy(*self.keys).agg(
            F.max("_commit").alias("_newest")
        )
        is_current = col("_commit") >= coalesce("_newest", lit(0))
        joined_df = self.near(df, replaced_keys).join(latest_commits, self.keys, "left")
        current_df = joined_df.filter(is_current).select(df.columns)
        if self.zone is None:
            return current_df
        return current_df.union(self._join_zones(df, replaced_keys, "left_anti"))

    def _join_zones(self, df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        zones = broadcast(other_df.select(self.zone.alias("_zone")).distinct())
        return df.join(zones, self.zone == col("_zone"), how)

    def _write(self, commit: Commit, df: DataFrame, cleared: DataFrame | None) -> None:
        df = df.withColumn("_cleared", lit(False))
        if cleared is not None:
            tombstones = cleared.select(*self.keys, lit(True).alias("_cleared"))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        df.withColumn("_commit", lit(commit.number)).write.parquet(self._folder(commit))

    def _rows(self, version: TableVersion) -> DataFrame:
        """Read all data rows in the version's commits, each with its ``_commit`` number."""
        return self._keys(version).filter("NOT _cleared").drop("_cleared")

    def _keys(self, version: TableVersion) -> DataFrame:
        """Read rows for every key written or deleted by the version's commits, with ``_commit``."""
        schema = (
            StructType([*version.schema])
            .add("_cleared", "boolean")
            .add("_commit", "integer")
        )
        return self.spark.read.schema(schema).parquet(
            *map(self._folder, version.commits)
        )

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/{commit.name}"
