"""Publish report outputs: chart data, the summary file and results of view requests."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from spreadloom.functions.panel import PANEL_KEYS, in_trailing_years
from spreadloom.jobs.panels import get_panel_table
from spreadloom.jobs.parallel import run_in_parallel
from spreadloom.operators import requests as views
from spreadloom.operators.charts import (
    REPORT_CHARTS,
    Chart,
    build_chart_points,
    find_shaded_spans,
)
from spreadloom.operators.summary import EXTENDED_LABELS, summarize_year
from spreadloom.shared import materialize
from spreadloom.sources.indexed import IndexedTable
from spreadloom.sources.saved import VersionedTable
from spreadloom.sources.workspace import Workspace

# Maps each column name to its header in the published summary file.
SUMMARY_HEADER = {
    "panel_id": "panel_id",
    "metric": "Metric",
    "current_value": "Current",
    "high_1y": "1y High",
    "low_1y": "1y Low",
}


class ChartData(NamedTuple):
    points: DataFrame
    spans: DataFrame


class Report(NamedTuple):
    charts: ChartData
    summary: DataFrame


def get_report_table(workspace: Workspace, name: str) -> VersionedTable:
    """Return the report's ``points``, ``spans`` or ``summary`` table."""
    return workspace.table(f"report/{name}", PANEL_KEYS)


def summary_csv(workspace: Workspace) -> IndexedTable:
    """Return the summary CSV table, with each panel's metrics sorted in display order."""
    display_order = array_position(lit(list(EXTENDED_LABELS.values())), col("Metric"))
    return workspace.indexed(
        "report/summary_csv", file_format="csv", order=[display_order]
    )


def publish_charts(
    workspace: Workspace,
    panel: DataFrame,
    charts: Sequence[Chart],
    changed: DataFrame | None = None,
) -> ChartData:
    """Save the chart points and recession intervals, and return the saved data."""
    points = get_report_table(workspace, "points").renew(
        build_chart_points(panel, charts), changed
    )
    return ChartData(
        points,
        get_report_table(workspace, "spans").renew(find_shaded_spans(points), changed),
    )


def publish_summary(
    workspace: Workspace, summary: DataFrame, changed: DataFrame | None = None
) -> DataFrame:
    """Save a summary as a table and as CSV."""
    saved = get_report_table(workspace, "summary").renew(summary, changed)
    csv_rows = saved.select(*SUMMARY_HEADER).toDF(*SUMMARY_HEADER.values())
    summary_csv(workspace).renew(csv_rows, changed)
    return saved


def publish_panel_report(
    workspace: Workspace,
    panel: DataFrame,
    charts: Sequence[Chart] = REPORT_CHARTS,
    changed: DataFrame | None = None,
) -> Report:
    """Publish the report from saved panel rows, in full or for the ``changed`` panels only."""
    summary = summarize_year(panel.filter(in_trailing_years(1)))
    outputs = run_in_parallel(
        workspace.spark,
        lambda: publish_charts(workspace, panel, charts, changed),
        lambda: publish_summary(workspace, summary, changed),
    )
    return Report(*outputs)


def publish_report(
    workspace: Workspace, charts: Sequence[Chart] = REPORT_CHARTS
) -> Report:
    """Publish the report from the saved panel; raises ``MissingDataError`` if there is none."""
    return publish_panel_report(workspace, get_panel_table(workspace).read(), charts)


def serve_requests(
    workspace: Workspace, panel: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return summary statistics for each requested chart line and save the data to render it.

    ``views/lines`` lists the lines of each distinct view. Their points and shaded spans are saved
    to ``views/points`` and ``views/spans``, keyed by panel, window and unit, so views with the same
    key share one copy. ``views/set_aside`` holds the rejected requests and their reasons.
    """
    resolved = materialize(views.resolve_options(requests))
    accepted = resolved.filter(col("reason").isNull())
    points = workspace.table("views/points").overwrite(
        views.build_window_points(panel, accepted)
    )
    spans = workspace.table("views/spans").overwrite(
        find_shaded_spans(points, views.WINDOW_KEYS)
    )
    with_stats = materialize(
        views.join_window_stats(resolved, views.compute_window_stats(points, spans))
    )
    lines = views.build_view_lines(with_stats)
    rejected = with_stats.filter("reason IS NOT NULL").select(
        "request_id", *views.VIEW_KEYS, "reason"
    )
    distinct_lines = lines.select(
        *views.VIEW_KEYS, "chart", "series", "n_spans"
    ).distinct()
    run_in_parallel(
        workspace.spark,
        lambda: workspace.table("views/set_aside").overwrite(rejected),
        lambda: workspace.table("views/lines").overwrite(distinct_lines),
    )
    return lines.drop(*views.VIEW_KEYS)
