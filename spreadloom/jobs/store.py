"""The raw snapshot store and its download, audit and archive jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit

from spreadloom.operators import downloads, snapshots
from spreadloom.operators.joins import salted_join
from spreadloom.operators.snapshots import FILE_KEYS
from spreadloom.sources import raw_folder
from spreadloom.sources.service import DownloadService
from spreadloom.sources.workspace import Workspace

_RUN_KEYS = ["source_id", "first_file"]


class SnapshotStore:
    """Stores the full file history, plus a shortlist of the best file per source from each put.

    Panels are built from the shortlist only, so refresh time does not grow with history. The same
    holds for ``put``, which reads no existing files except when compacting recent commits.
    """

    def __init__(self, workspace: Workspace) -> None:
        self.files = workspace.table("store/files", FILE_KEYS)
        self._short_list = workspace.indexed("store/short_list", "source_id")

    def put(self, files: DataFrame) -> DataFrame:
        """Upsert files by source and file name, and return the written rows.

        This is idempotent, so an interrupted put can be recovered by retrying it.
        """
        written = self.files.replace(files.select(*FILE_KEYS, "content", "modified_at"))
        put_version = lit(self.files.version())
        self._short_list.append(
            snapshots.choose_files(written).withColumn("put_no", put_version)
        )
        self._short_list.compact(_select_best_files)
        self.files.compact()
        return written

    def merge(self, responses: DataFrame) -> DataFrame:
        """Upsert the successful downloads. Failed sources keep their existing files."""
        return self.put(downloads.get_downloaded_files(responses))

    def chosen(
        self, sources: DataFrame | None = None, pending_files: DataFrame | None = None
    ) -> DataFrame:
        """Return the best file for each source, optionally restricted to ``sources``.

        ``pending_files`` are treated as the most recent put, but are not stored.
        """
        source_ids = None if sources is None else sources.select("source_id").distinct()
        candidates = (
            self._short_list.read()
            if source_ids is None
            else self._short_list.read_keys(source_ids)
        )
        if pending_files is not None:
            if source_ids is not None:
                pending_files = pending_files.join(source_ids, "source_id", "left_semi")
            put_version = lit(self.files.version() + 1)
            candidates = candidates.union(
                pending_files.withColumn("put_no", put_version).select(
                    candidates.columns
                )
            )
        return _select_best_files(candidates).drop("put_no")

    def export(self, root: str) -> DataFrame:
        """Write all files under ``root``, one folder per source, and return each file's status."""
        return raw_folder.write_files(self.files.read(), root)


def _select_best_files(short_list: DataFrame) -> DataFrame:
    return snapshots.choose_files(short_list, ties=["put_no"])


def upsert_downloads(workspace: Workspace, responses: DataFrame) -> DataFrame:
    """Upsert downloads and list every stored file as ``kept``, ``replaced`` or ``added``."""
    store = SnapshotStore(workspace)
    before = store.files.read_if_saved()
    written = store.merge(responses)
    existing = written.limit(0) if before is None else before
    actions = written.select(*FILE_KEYS).join(
        existing.select(*FILE_KEYS, lit("replaced").alias("action")), FILE_KEYS, "left"
    )
    return (
        store.files.read(*snapshots.fingerprint_columns())
        .join(actions.fillna({"action": "added"}), FILE_KEYS, "left")
        .fillna({"action": "kept"})
        .select(*FILE_KEYS, "action", "n_bytes", "sha256")
    )


def fetch_sources(
    workspace: Workspace, requests: DataFrame, service: DownloadService
) -> DataFrame:
    """Call the service once per request, store the downloads, and return each request's outcome.

    The outcomes are saved to ``fetch_outcomes``, including the error for each failed id.
    """
    responses = service(requests)
    SnapshotStore(workspace).merge(responses)
    outcomes = downloads.resolve_request_outcomes(requests, responses)
    return workspace.table("fetch_outcomes").overwrite(outcomes)


def save_failed_downloads(
    workspace: Workspace, responses: DataFrame, runs: DataFrame | None = None
) -> DataFrame:
    """Save failed responses to ``failed_downloads``, optionally restricted to ``runs``."""
    failures = downloads.get_failed_responses(responses)
    if runs is not None:
        failures = failures.join(runs, "run_id", "left_semi")
    return workspace.table("failed_downloads").overwrite(failures)


def audit_files(workspace: Workspace, files: DataFrame) -> DataFrame:
    """Validate every file and save lines with an invalid date or value to ``quarantined_lines``."""
    findings = workspace.table("file_findings").overwrite(
        snapshots.inspect_files(files)
    )
    bad_lines = findings.select(*FILE_KEYS, inline("bad_lines"))
    workspace.table("quarantined_lines").overwrite(bad_lines)
    chosen = snapshots.choose_files(
        findings.select(*FILE_KEYS, lit(True).alias("is_chosen"))
    )
    leading_cols = [*FILE_KEYS, "verdict", "is_chosen"]
    audit_results = findings.drop("bad_lines").join(chosen, FILE_KEYS, "left")
    count_cols = [c for c in audit_results.columns if c not in leading_cols]
    return audit_results.fillna({"is_chosen": False}).select(*leading_cols, *count_cols)


def archive_files(workspace: Workspace, files: DataFrame) -> DataFrame:
    """Archive daily files, deduplicating consecutive identical ones, and return stats per run."""
    index = workspace.table("archive/index").overwrite(snapshots.with_first_copy(files))
    runs = index.groupBy(*_RUN_KEYS, "n_bytes", "sha256").agg(
        F.max("file_name").alias("last_file"), count("*").alias("n_files")
    )
    contents = files.selectExpr("source_id", "file_name AS first_file", "content")
    archived = workspace.table("archive/runs").overwrite(runs.join(contents, _RUN_KEYS))
    bytes_saved = (col("n_bytes") * (col("n_files") - 1)).alias("bytes_saved")
    return archived.select(
        *_RUN_KEYS, "last_file", "n_files", "n_bytes", "sha256", bytes_saved
    )


def restore_files(workspace: Workspace) -> DataFrame:
    """Return every archived daily file with its original content, byte for byte."""
    index = workspace.table("archive/index").read()
    runs = workspace.table("archive/runs").read().select(*_RUN_KEYS, "content")
    return salted_join(index, runs, _RUN_KEYS, "file_name").select(
        *FILE_KEYS, "content"
    )
