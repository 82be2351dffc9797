"""Versioned tables of plain files with a manifest, so key lookups open only the matching files.

Each commit contains ``rows``, size-bounded Parquet or CSV files clustered by key, and a Parquet
``manifest`` with each key's ``file`` and ``n_rows`` as of that ``version``. A null file marks a
deleted key. Unless the table is appended to, external readers can find all of a key's rows in the
file referenced by its latest manifest entry.

Data and manifest files are both sorted by key, so lookups can skip pages using Parquet statistics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    substring_index,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from spreadloom.operators.joins import apply_join_hint
from spreadloom.sources.commits import REPLACE, Commit, TableVersion
from spreadloom.sources.saved import VersionedTable

FILE_BYTES_SETTING = "spark.spreadloom.fileBytes"
WHOLE_FILES_SETTING = "spark.spreadloom.wholeFiles"

_DEFAULT_FILE_BYTES = 32 << 20
# Maximum bytes per numeric field. Used to size files until a table is large enough to measure.
_FIELD_BYTES = {"parquet": 9, "csv": 24}
# CSV uses a header, ISO dates and empty fields for nulls; a bad header or field raises an error.
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {"header": True, "escape": '"', "enforceSchema": False, "mode": "FAILFAST"},
}
# The low 33 bits of monotonically_increasing_id() hold the row position within the partition.
_ROW_POSITION_MASK = (1 << 33) - 1
_INDEX_ENTRY_BYTES = 32
# Maximum number of keys in a pushdown filter. With more, few pages could be skipped.
_MAX_FILTER_KEYS = 64


class IndexedTable(VersionedTable):
    """A table in which each write stores a ``key``'s rows in a single file, sorted by ``order``.

    Files roll over at the first key boundary after reaching ``spark.spreadloom.fileBytes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str = "panel_id",
        file_format: str = "parquet",
        order: Sequence[Column | str] = (),
    ) -> None:
        super().__init__(spark, path, [key])
        self.key = key
        self.file_format = file_format
        self.order = order

    def manifest(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current ``file``, ``n_rows`` and ``version`` for the given keys, or all."""
        return self._entries(
            keys_df, None if keys_df is None else self._filter_for(keys_df)
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows for the keys in ``keys_df``, opening only the files that contain them.

        ``keys_df`` may be evaluated up to three times. For small key sets, only the Parquet pages
        that can contain the keys are read, in both data and manifest files.
        """
        schema = self._saved().schema
        key_filter = self._filter_for(keys_df)
        entries = self._entries(keys_df, key_filter)
        entry_bytes = F.sum(
            octet_length(col(self.key).cast("string")) + _INDEX_ENTRY_BYTES
        )
        paths, n_bytes = {}, 0
        for version, file, size in (
            entries.groupBy("version", "file").agg(entry_bytes).collect()
        ):
            paths.setdefault(version, []).append(f"{self.path}/{file}")
            n_bytes += size
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        key_commits = entries.select(self.key, col("version").alias("_commit"))
        df = self._scan(schema, paths)
        key_commits = apply_join_hint(key_commits, n_bytes)
        if key_filter is not None:
            df = df.filter(key_filter)
        return df.join(key_commits, key_commits.columns, "left_semi").select(
            schema.names
        )

    def describe(self, columns: Sequence[str] = ()) -> dict:
        """Return metadata for external readers of the current version (all columns by default)."""
        version = self._saved()
        fields = [version.schema[name] for name in columns or version.schema.names]
        return {
            "folder": self.path,
            "version": version.number,
            "file_format": self.file_format,
            "columns": {field.name: field.dataType.simpleString() for field in fields},
            "manifests": [
                f"{self._folder(commit)}/manifest" for commit in version.commits
            ],
        }

    def replace(self, df: DataFrame, cleared: DataFrame | None = None) -> DataFrame:
        """Replace rows by key, using copy-on-write if ``spark.spreadloom.wholeFiles`` is enabled.

        In that mode the other keys in the affected files are rewritten too, so no active file
        contains stale rows. This supports readers that cannot filter.
        """
        if (
            self.spark.conf.get(WHOLE_FILES_SETTING, "false") != "true"
            or not self.exists()
        ):
            return super().replace(df, cleared)
        changed_keys = df.select(self.key)
        if cleared is not None:
            changed_keys = changed_keys.union(cleared.select(self.key))
        affected_entries = self.manifest().join(
            self.manifest(changed_keys), "file", "left_semi"
        )
        colocated_keys = affected_entries.join(changed_keys, self.key, "left_anti")
        written_df = super().replace(
            df.unionByName(self.read_keys(colocated_keys)), cleared
        )
        return written_df.join(colocated_keys, self.key, "left_anti").select(df.columns)

    def _filter_for(self, keys_df: DataFrame) -> Column | None:
        """Build a pushdown filter for the given keys, or return None if there are too many."""
        keys = keys_df.select(self.key).dropna().distinct().take(_MAX_FILTER_KEYS + 1)
        return (
            col(self.key).isin([key for (key,) in keys])
            if len(keys) <= _MAX_FILTER_KEYS
            else None
        )

    def _entries(
        self, keys_df: DataFrame | None, key_filter: Column | None
    ) -> DataFrame:
        """Return current manifest entries. Keys resolve independently, so filter by key first."""
        version = self._saved()
        version_col = col("version")
        entries = self._keys(version).withColumnRenamed("_commit", "version")
        if key_filter is not None:
            entries = entries.filter(key_filter)
        elif keys_df is not None:
            entries = entries.join(keys_df.select(self.key), self.key, "left_semi")
        if replace_versions := [
            c.number for c in version.commits[1:] if c.kind == REPLACE
        ]:
            replace_version = when(
                version_col.isin(replace_versions), version_col
            ).otherwise(0)
            latest_replace = F.max(replace_version).over(Window.partitionBy(self.key))
            entries = entries.withColumn("_newest", latest_replace).filter(
                "version >= _newest"
            )
        return entries.filter("file IS NOT NULL").drop("_newest")

    def _write(self, commit: Commit, df: DataFrame, cleared: DataFrame | None) -> None:
        commit_dir = self._folder(commit)
        writer = self._in_slots(df).write.options(**_FORMAT_OPTIONS[self.file_format])
        writer.save(f"{commit_dir}/rows", self.file_format, partitionBy="slot")
        path = col("_metadata.file_path").alias("path")
        counts = (
            self._load(df.schema, [f"{commit_dir}/rows"])
            .groupBy(self.key, path)
            .count()
        )
        file = substring_index("path", "/", -4)
        n_rows = col("count")
        entries = counts.select(self.key, file.alias("file"), n_rows.alias("n_rows"))
        if cleared is not None:
            all_keys = counts.unionByName(
                cleared.select(self.key), allowMissingColumns=True
            )
            agg_exprs = F.max(file).alias("file"), zeroifnull(F.sum(n_rows)).alias(
                "n_rows"
            )
            entries = all_keys.groupBy(self.key).agg(*agg_exprs)
        entries = entries.withColumn("version", lit(commit.number))
        entries.sortWithinPartitions(self.key).write.parquet(f"{commit_dir}/manifest")

    def _in_slots(self, df: DataFrame) -> DataFrame:
        """Assign the same ``slot`` to keys that share an output file, and sort within partitions.

        Input already partitioned by the key is not shuffled, whatever its partition count. Rows
        are numbered in input order, which needs no extra sort if they are also sorted by the key.
        """
        key_window = Window.partitionBy(self.key).rowsBetween(
            Window.unboundedPreceding, 0
        )
        key_offset = count("*").over(key_window) - 1
        partition_offset = monotonically_increasing_id().bitwiseAND(_ROW_POSITION_MASK)
        offset_df = df.withColumn("slot", key_offset)
        slot = floor((partition_offset - col("slot")) / self._rows_per_file(df))
        return offset_df.withColumn("slot", slot).sortWithinPartitions(
            "slot", self.key, *self.order
        )

    def _rows_per_file(self, df: DataFrame) -> float:
        file_bytes = int(
            self.spark.conf.get(FILE_BYTES_SETTING, str(_DEFAULT_FILE_BYTES))
        )
        version = self.log.current()
        largest_commit = max(
            version.commits, key=lambda commit: commit.n_bytes, default=None
        )
        if largest_commit and largest_commit.n_bytes > file_bytes:
            entries = self._keys(version._replace(commits=[largest_commit]))
            if n_rows := entries.agg(F.sum("n_rows")).first()[0]:
                return file_bytes * n_rows / largest_commit.n_bytes
        return file_bytes / (_FIELD_BYTES[self.file_format] * len(df.columns))

    def _rows(self, version: TableVersion) -> DataFrame:
        data_dirs = {
            commit.number: [f"{self._folder(commit)}/rows"]
            for commit in version.commits
        }
        return self._scan(version.schema, data_dirs)

    def _keys(self, version: TableVersion) -> DataFrame:
        schema = StructType([version.schema[self.key]])
        schema = (
            schema.add("file", "string").add("n_rows", "long").add("version", "integer")
        )
        manifest_dirs = [
            f"{self._folder(commit)}/manifest" for commit in version.commits
        ]
        entries = self.spark.read.schema(schema).parquet(*manifest_dirs)
        return entries.withColumnRenamed("version", "_commit")

    def _scan(self, schema: StructType, paths: Mapping[int, list[str]]) -> DataFrame:
        commit_dfs = [
            self._load(schema, paths[n]).withColumn("_commit", lit(n)) for n in paths
        ]
        return reduce(DataFrame.union, commit_dfs)

    def _load(self, schema: StructType, paths: list[str]) -> DataFrame:
        options = {"recursiveFileLookup": True, **_FORMAT_OPTIONS[self.file_format]}
        return self.spark.read.load(paths, self.file_format, schema, **options)
