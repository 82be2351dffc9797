"""Build, save, load and update the panel table."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spreadloom.errors import MissingDataError
from spreadloom.functions.panel import PANEL_KEYS
from spreadloom.jobs.parallel import run_in_parallel
from spreadloom.jobs.store import SnapshotStore
from spreadloom.operators import catalog as catalogs
from spreadloom.operators.joins import lookup_join
from spreadloom.operators.panel import (
    align_series,
    build_complete_panel,
    forward_fill,
    last_sightings,
    filter_latest_snapshots,
    sightings,
    clean_series_rows,
)
from spreadloom.operators.revisions import diff_panels
from spreadloom.series import PANEL_COLUMNS, get_column_names
from spreadloom.shared import materialize
from spreadloom.sizing import spread, estimate_stored_bytes
from spreadloom.sources.indexed import IndexedTable
from spreadloom.sources.saved import VersionedTable
from spreadloom.sources.workspace import Workspace

PANEL_FIELDS = ["panel_id", "obs_date", *get_column_names(PANEL_COLUMNS)]

_CSV_HEADER = ["panel_id", "DATE", *PANEL_COLUMNS]


class PanelDraft(NamedTuple):
    """The ids of the panels to rebuild, and their catalog entries with parsed file contents."""

    panel_ids: DataFrame
    entries: DataFrame


def get_panel_table(workspace: Workspace) -> IndexedTable:
    """Return the Parquet table of complete panels, which also records the series each one has."""
    return workspace.indexed("panel", order=["obs_date"])


def get_problems_table(workspace: Workspace) -> VersionedTable:
    """Return the table that records why catalog panels were excluded from the panel table."""
    return workspace.table("panel_problems", PANEL_KEYS)


def panel_csv(workspace: Workspace) -> IndexedTable:
    """Return the CSV copy of the panel table. Each panel is in one file, in ascending date order."""
    return workspace.indexed("panel_csv", file_format="csv", order=["DATE"])


def with_csv_header(panel: DataFrame) -> DataFrame:
    return panel.select(PANEL_FIELDS).toDF(*_CSV_HEADER)


def save_csv_copy(
    workspace: Workspace, saved_df: DataFrame, changed: DataFrame | None = None
) -> None:
    """Overwrite the CSV copy with the saved rows, or replace only the ``changed`` panels if given."""
    csv_df = spread(
        with_csv_header(saved_df), estimate_stored_bytes(saved_df), *PANEL_KEYS
    )
    panel_csv(workspace).renew(csv_df, changed)


def save_panel(workspace: Workspace, panel: DataFrame) -> DataFrame:
    """Overwrite the saved panel as Parquet and as CSV, and return the Parquet copy."""
    saved_df = get_panel_table(workspace).overwrite(panel)
    save_csv_copy(workspace, saved_df)
    return saved_df


def load_panel_csv(workspace: Workspace) -> DataFrame:
    """Read the CSV copy with typed columns; raise ``MissingDataError`` if it does not exist."""
    return panel_csv(workspace).read().toDF(*PANEL_FIELDS)


def load_series(
    workspace: Workspace, catalog: DataFrame, selected_files: DataFrame
) -> DataFrame:
    """Load the selected files into ``catalog_series``, a long-format table by panel and series."""
    entries = catalogs.resolve_entries(catalog, selected_files)
    get_problems_table(workspace).overwrite(catalogs.panel_problems(entries))
    series_df = catalogs.explode_entries(entries).select(
        "panel_id",
        "series",
        "obs_date",
        "value",
        "source_id",
        "ord",
        "kind",
        "file_name",
    )
    return workspace.table("catalog_series").overwrite(series_df)


def build_all_panels(
    workspace: Workspace, catalog: DataFrame, selected_files: DataFrame
) -> DataFrame:
    """Rebuild every panel's full history from the selected files and record why any are excluded.

    Forward fill can propagate a revision to any later row, so the table is overwritten rather than
    appended to. If no panel has a usable file, the job fails and the panel table is left unchanged.
    """
    entries = catalogs.resolve_entries(catalog, selected_files)

    def write_panels() -> DataFrame:
        if entries.filter("is_usable").isEmpty():
            raise MissingDataError(
                "no panel has a usable raw file; fetch the sources first"
            )
        return get_panel_table(workspace).overwrite(
            build_complete_panel(catalogs.align_entries(entries))
        )

    def write_problems() -> None:
        get_problems_table(workspace).overwrite(catalogs.panel_problems(entries))

    return run_in_parallel(workspace.spark, write_panels, write_problems)[0]


def build(
    workspace: Workspace, catalog: DataFrame, selected_files: DataFrame
) -> DataFrame:
    """Build every panel and save the result as both Parquet and CSV."""
    saved_df = build_all_panels(workspace, catalog, selected_files)
    save_csv_copy(workspace, saved_df)
    return saved_df


def prepare_panel_draft(
    workspace: Workspace,
    catalog: DataFrame,
    panels: DataFrame,
    incoming_files: DataFrame | None = None,
) -> PanelDraft:
    """Parse the stored or incoming files of the given panels only, without modifying any table."""
    filtered_catalog = materialize(catalog.join(panels, "panel_id", "left_semi"))
    selected_files = SnapshotStore(workspace).chosen(filtered_catalog, incoming_files)
    entries = catalogs.resolve_entries(filtered_catalog, selected_files)
    return PanelDraft(filtered_catalog.select("panel_id").distinct(), entries)


def rebuild_panels(workspace: Workspace, draft: PanelDraft) -> DataFrame:
    """Replace the saved rows and problems of the panels in ``draft``, and return their new rows.

    A rejected panel's rows are deleted. ``editions.publish_incremental`` updates the other outputs.
    """
    panel_ids, entries = draft
    panel_table = get_panel_table(workspace)
    problems_table = get_problems_table(workspace)
    rebuilt_df, _ = run_in_parallel(
        workspace.spark,
        lambda: panel_table.renew(
            build_complete_panel(catalogs.align_entries(entries)), panel_ids
        ),
        lambda: problems_table.renew(catalogs.panel_problems(entries), panel_ids),
    )
    return rebuilt_df


def load_or_build_panels(workspace: Workspace, observations: DataFrame) -> DataFrame:
    """Load saved panels and build missing ones on the fly, without saving them.

    The ``origin`` column marks each row as ``saved`` or ``built``.
    """
    table = get_panel_table(workspace)
    saved_df = table.read_if_saved()
    if (saved_df is None or saved_df.isEmpty()) and clean_series_rows(
        observations
    ).isEmpty():
        raise MissingDataError(
            "there is neither a saved panel nor raw data to build one from"
        )
    if saved_df is None:
        return build_complete_panel(align_series(observations)).withColumn(
            "origin", lit("built")
        )
    observed_ids, saved_ids = (
        df.select("panel_id").distinct() for df in (observations, saved_df)
    )
    unsaved_ids = observed_ids.join(saved_ids, "panel_id", "left_anti")
    unsaved_observations = lookup_join(
        observations, unsaved_ids, PANEL_KEYS, "obs_date", "left_semi"
    )
    built_df = build_complete_panel(align_series(unsaved_observations)).withColumn(
        "origin", lit("built")
    )
    return saved_df.withColumn("origin", lit("saved")).unionByName(built_df)


def get_filled_table(workspace: Workspace) -> IndexedTable:
    """Return the forward-filled table that ``save_filled_panels`` creates and ``merge_snapshots`` updates."""
    return workspace.indexed("filled", order=["obs_date"])


def save_filled_panels(workspace: Workspace, observations: DataFrame) -> None:
    """Save the forward-filled panels, plus the latest unfilled observations for incremental merges."""
    latest_df = _get_last_observations_table(workspace).overwrite(
        last_sightings(sightings(observations))
    )
    get_filled_table(workspace).overwrite(
        forward_fill(filter_latest_snapshots(latest_df))
    )


def merge_snapshots(
    workspace: Workspace, observations: DataFrame, since: date
) -> DataFrame:
    """Merge the snapshots after ``since`` into the forward-filled table and return the changes.

    Earlier snapshots are not read. New snapshots are merged into the saved latest observations of
    the affected panels. Only those panels' files are read, and only their rows are written. The
    merge is idempotent.
    """
    filled_table = get_filled_table(workspace)
    latest_table = _get_last_observations_table(workspace)
    new_observations = observations.filter(col("snapshot_date") > since)
    incoming_df = materialize(last_sightings(sightings(new_observations)))
    affected_ids = materialize(incoming_df.select("panel_id").distinct())
    before_df = filled_table.read_keys(affected_ids)
    existing_df = latest_table.read_keys(affected_ids)
    merged_df = latest_table.replace(
        last_sightings(existing_df.unionByName(incoming_df))
    )
    after_df = filled_table.replace(forward_fill(filter_latest_snapshots(merged_df)))
    latest_table.compact()
    filled_table.compact()
    return diff_panels(before_df, after_df)


def _get_last_observations_table(workspace: Workspace) -> IndexedTable:
    return workspace.indexed("sightings", order=["obs_date"])
