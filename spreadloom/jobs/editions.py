"""Atomically publish the exports of each completed refresh at a fixed location.

The pointer file ``<workspace>/current.json`` references the manifests of the panel CSV, panel
Parquet and summary CSV exports. It is replaced only after all three are complete, so readers always
see one consistent set of exports (an *edition*), and a cancelled job leaves the previous edition
current. The Parquet export is a version of the saved panel table, so it is not written twice.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame

from spreadloom.errors import MissingDataError, JobCancelledError
from spreadloom.jobs import panels, report
from spreadloom.jobs.parallel import run_in_parallel
from spreadloom.shared import write_text_atomic
from spreadloom.sources.indexed import IndexedTable
from spreadloom.sources.workspace import Workspace

StopCheck = Callable[[str], bool]


def publish_all(
    workspace: Workspace, should_stop: StopCheck | None = None
) -> report.Report:
    """Rebuild the report and all exports from the saved panel and publish them as a new edition.

    ``should_stop`` is called with each export's name before it starts, so a job past its deadline
    can abort with ``JobCancelledError``. Exports already in progress finish but are not published.
    """
    return _publish_edition(
        workspace, panels.get_panel_table(workspace).read(), None, should_stop
    )


def publish_incremental(workspace: Workspace) -> None:
    """Update the report and exports with the panels saved since the last edition.

    Only the changed panels are read and written. This is a no-op if nothing has changed.
    """
    table = panels.get_panel_table(workspace)
    edition = workspace.edition()
    published_version = edition and edition["exports"]["panel_parquet"]["version"]
    if not table.exists() or published_version == table.version():
        return
    if changes := published_version and table.changes_since(published_version):
        _publish_edition(workspace, changes.rows, changes.keys)
    else:
        publish_all(workspace)


def read_export(workspace: Workspace, name: str) -> DataFrame:
    """Read an export of the current edition, using only the pointer file to locate it."""
    if not (edition := workspace.edition()):
        raise MissingDataError(f"nothing has been published at {workspace.pointer}")
    export = edition["exports"][name]
    table = IndexedTable(
        workspace.spark, export["folder"], file_format=export["file_format"]
    )
    return table.read(version=export["version"]).select(*export["columns"])


def _publish_edition(
    workspace: Workspace,
    panel_df: DataFrame,
    changed_keys: DataFrame | None,
    should_stop: StopCheck | None = None,
) -> report.Report:
    writers = {
        "summary_csv": lambda: report.publish_panel_report(
            workspace, panel_df, changed=changed_keys
        ),
        "panel_csv": lambda: panels.save_csv_copy(workspace, panel_df, changed_keys),
    }

    def write_export(name: str) -> object:
        if should_stop and should_stop(name):
            raise JobCancelledError(
                f"stopped before {name}; the previous edition stays current"
            )
        return writers[name]()

    published_report, _ = run_in_parallel(
        workspace.spark, *[partial(write_export, name) for name in writers]
    )
    edition = {
        "edition": (workspace.edition() or {"edition": 0})["edition"] + 1,
        "published_on": datetime.now(timezone.utc).date().isoformat(),
        "exports": {
            "panel_csv": panels.panel_csv(workspace).describe(),
            "panel_parquet": panels.get_panel_table(workspace).describe(
                panels.PANEL_FIELDS
            ),
            "summary_csv": report.summary_csv(workspace).describe(),
        },
    }
    write_text_atomic(workspace.spark, workspace.pointer, json.dumps(edition))
    return published_report
