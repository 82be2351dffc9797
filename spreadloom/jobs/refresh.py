"""Panel refresh jobs: nightly, on-demand, and backfill after an outage."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, when

from spreadloom.jobs import editions, panels
from spreadloom.jobs.parallel import run_in_parallel
from spreadloom.jobs.report import Report
from spreadloom.jobs.store import SnapshotStore, save_failed_downloads
from spreadloom.operators import downloads
from spreadloom.operators.catalog import filter_standard_entries
from spreadloom.operators.joins import lookup_join
from spreadloom.shared import materialize
from spreadloom.sources.workspace import Workspace

log = logging.getLogger(__name__)

_RUN_LOG_SCHEMA = (
    "night date, panel_id bigint, status string, n_rows bigint, as_of_date date, "
    "hy_ig_spread double"
)


def run_nightly_refresh(
    workspace: Workspace,
    catalog: DataFrame,
    responses: DataFrame,
    should_stop: editions.StopCheck | None = None,
) -> Report:
    """Store the downloads, rebuild and save every panel, and publish the report and exports.

    A failed stage aborts the remaining stages, whereas a failed download is only recorded. For
    ``should_stop``, see ``editions.publish_all``.
    """
    store = SnapshotStore(workspace)
    run_in_parallel(
        workspace.spark,
        lambda: store.merge(responses),
        lambda: save_failed_downloads(workspace, responses),
    )
    panels.build_all_panels(workspace, catalog, store.chosen())
    return editions.publish_all(workspace, should_stop)


def run_on_demand_refresh(
    workspace: Workspace, catalog: DataFrame, runs: DataFrame, responses: DataFrame
) -> DataFrame:
    """Refresh the panels with a full update request, using the latest such run for each.

    Returns, per panel, the number of fetched and failed sources, and the as-of date and row count
    before and after the refresh. Saves failed sources to ``update_warnings``, then publishes the
    report and exports. No files are read and no rows are written for other panels.
    """
    latest_runs = materialize(downloads.get_latest_full_runs(runs))
    requests = (
        latest_runs.join(catalog, "panel_id").select(*downloads.REQUEST_KEYS).distinct()
    )
    outcomes = materialize(downloads.resolve_request_outcomes(requests, responses))
    is_ok = col("status") == "ok"
    store = SnapshotStore(workspace)
    panel_table = panels.get_panel_table(workspace)
    run_in_parallel(
        workspace.spark,
        lambda: store.merge(
            downloads.deduplicate_responses(responses).join(
                latest_runs, "run_id", "left_semi"
            )
        ),
        lambda: workspace.table("update_warnings").overwrite(outcomes.filter(~is_ok)),
    )
    before = panel_table.read_keys(latest_runs) if panel_table.exists() else None
    after = panels.rebuild_panels(
        workspace, panels.prepare_panel_draft(workspace, catalog, latest_runs)
    )
    editions.publish_incremental(workspace)
    counts = outcomes.groupBy("run_id").agg(
        count_if(is_ok).alias("n_fetched"), count_if(~is_ok).alias("n_failed")
    )
    result = latest_runs.join(counts, "run_id", "left")
    for suffix, panel_rows in [
        ("before", after.limit(0) if before is None else before),
        ("after", after),
    ]:
        panel_stats = panel_rows.groupBy("panel_id").agg(
            F.max("obs_date").alias(f"as_of_{suffix}"),
            count("*").alias(f"n_rows_{suffix}"),
        )
        result = result.join(panel_stats, "panel_id", "left")
    return result.fillna(0, ["n_fetched", "n_failed", "n_rows_before", "n_rows_after"])


class BackfillJob:
    """Resumable backfill that processes nightly downloads in date order.

    Each night has three steps: store its files, rebuild its panels, and commit it to the ``nights``
    run log. The first two are idempotent, so a restart resumes from the first uncommitted night.
    A committed night is never reprocessed, so only pass responses for complete days.

    The next night's files are parsed while the current night's panels are being saved. This
    prefetch modifies no table, so nothing is stored for a night until the previous one commits.
    """

    def __init__(
        self, workspace: Workspace, catalog: DataFrame, responses: DataFrame
    ) -> None:
        self.workspace = workspace
        self.catalog = catalog
        self.responses = responses
        self.store = SnapshotStore(workspace)
        self.record = workspace.table("nights")

    def pending_nights(self) -> list[date]:
        """Return the sorted dates that have responses but are not yet committed to the run log."""
        nights = self.responses.select(downloads.fetch_day().alias("night")).distinct()
        if self.record.exists():
            completed = self.record.read().filter(col("panel_id").isNull())
            nights = nights.join(completed, "night", "left_anti")
        return sorted(row.night for row in nights.collect())

    def run(
        self, should_stop: Callable[[date], bool] = lambda night: False
    ) -> list[date]:
        """Process the pending nights and return the ones that completed.

        ``should_stop`` is checked after a night's files are stored and before its expensive
        rebuild, so a job with a deadline can defer the rebuild to the next run. The report and
        exports are published once no nights are pending.
        """
        completed, draft = [], None
        for night, next_night in pairwise([*self.pending_nights(), None]):
            self.store.put(self._files_of(night))
            if should_stop(night):
                log.info(
                    "stopping with the files of %s stored and its panels pending", night
                )
                return completed
            finish_night = partial(self._finish, night, draft)
            if next_night:
                prefetch_next = partial(self._draft_readers, next_night)
                _, draft = run_in_parallel(
                    self.workspace.spark, finish_night, prefetch_next
                )
            else:
                finish_night()
            completed.append(night)
        editions.publish_incremental(self.workspace)
        return completed

    def results(self) -> DataFrame:
        """Return the status, row count and latest values per completed night and panel."""
        if not self.record.exists():
            return self.workspace.spark.createDataFrame([], _RUN_LOG_SCHEMA)
        return self.record.read().filter(col("panel_id").isNotNull())

    def _files_of(self, night: date) -> DataFrame:
        """Return a night's files, using a raw timestamp range to allow Parquet filter pushdown."""
        start, end = (
            lit(day).cast("timestamp_ntz") for day in (night, night + timedelta(1))
        )
        is_in_range = (col("fetched_at") >= start) & (col("fetched_at") < end)
        return downloads.get_downloaded_files(self.responses.filter(is_in_range))

    def _draft_readers(self, night: date) -> panels.PanelDraft:
        """Draft the panels that depend on a night's files. Assumes earlier nights are stored."""
        files = self._files_of(night)
        sources = files.select("source_id").distinct()
        affected_entries = lookup_join(
            filter_standard_entries(self.catalog), sources, ["source_id"], "panel_id"
        )
        affected_panels = affected_entries.select("panel_id").distinct()
        return panels.prepare_panel_draft(
            self.workspace, self.catalog, affected_panels, files
        )

    def _finish(self, night: date, draft: panels.PanelDraft | None) -> None:
        """Rebuild and log a night's panels. A row with a null ``panel_id`` is the commit marker."""
        draft = draft or self._draft_readers(night)
        panel_rows = panels.rebuild_panels(self.workspace, draft)
        panel_stats = panel_rows.groupBy("panel_id").agg(
            count("*").alias("n_rows"),
            F.max("obs_date").alias("as_of_date"),
            max_by("hy_ig_spread", "obs_date").alias("hy_ig_spread"),
        )
        status = (
            when(col("is_rejected"), "rejected")
            .when(col("n_rows").isNull(), "empty")
            .otherwise("built")
        )
        results = (
            draft.entries.select("panel_id", "is_rejected")
            .distinct()
            .join(panel_stats, "panel_id", "left")
            .select("panel_id", status.alias("status"), *panel_stats.columns[1:])
            .fillna({"n_rows": 0})
        )
        night_col = lit(night).alias("night")
        commit_marker = self.workspace.spark.range(1, numPartitions=1).select(night_col)
        log_rows = results.select(night_col, "*")
        self.record.append(
            log_rows.unionByName(commit_marker, allowMissingColumns=True)
        )
        self.record.compact()
