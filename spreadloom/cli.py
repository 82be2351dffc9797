"""Fetch credit-spread series, build panels from them and publish reports, on Spark."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spreadloom.errors import MissingDataError
from spreadloom.jobs import editions, panels, refresh, store
from spreadloom.operators.downloads import (
    ALL_SOURCES,
    build_catalog_requests,
    fetch_day,
    get_requested_sources,
)
from spreadloom.operators.ladder import build_ladder_messages
from spreadloom.operators.runs import window_recession_spans
from spreadloom.operators.summary import EXTENDED_LABELS, summarize
from spreadloom.plans.listing import all_queries
from spreadloom.series import RANGE_YEARS, UNIT_FACTORS
from spreadloom.session import build_session
from spreadloom.sources import raw_folder
from spreadloom.sources.inputs import SCHEMAS
from spreadloom.sources.service import (
    URL_SETTING,
    DownloadService,
    get_url_template,
    live_service,
)
from spreadloom.sources.us_catalog import US_URL, build_us_catalog
from spreadloom.sources.workspace import Workspace
from spreadloom.streaming import snapshots, updates

WORKSPACE_CONF_KEY = "spark.spreadloom.workspace"

STREAM_JOBS = {
    job.name: job
    for job in (
        snapshots.FetchHealth,
        snapshots.LiveSummary,
        snapshots.SnapshotIngest,
        updates.LadderMonitor,
        updates.LatestValues,
        updates.LiveSpread,
        updates.SilentSeries,
        updates.UpdateLog,
        updates.ZScoreAlerts,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(args)
    except MissingDataError as exc:
        print(f"spreadloom: {exc}", file=sys.stderr)
        return 1
    return 0


def _import_raw(args: Namespace) -> None:
    """Import raw files into the snapshot store from a directory with one subdirectory per source."""
    files_df = raw_folder.list_files(
        raw_folder.list_sources(_get_spark(), args.folder), args.folder
    )
    stored_df = store.SnapshotStore(_resolve_workspace(args)).put(
        raw_folder.read_files(files_df, args.folder)
    )
    print(f"Stored {stored_df.count()} files")


def _export_raw(args: Namespace) -> None:
    """Export the snapshot store as raw files, with one subdirectory per source."""
    files_df = store.SnapshotStore(_resolve_workspace(args)).export(args.folder)
    is_written = col("status") == "written"
    print(f"Wrote {files_df.filter(is_written).count()} files")
    _warn_if_not_empty(
        "Refused for their names",
        files_df.filter(~is_written).select("source_id", "file_name"),
    )


def _fetch(args: Namespace) -> None:
    """Download sources into the snapshot store and report any failures."""
    requests_df = build_catalog_requests(_load_catalog(args), args.series)
    results_df = store.fetch_sources(
        _resolve_workspace(args), requests_df, _resolve_service(args)
    )
    failed_df = results_df.filter(col("status") != "ok")
    print(f"Fetched {results_df.count() - failed_df.count()} sources")
    _warn_if_not_empty(
        "Failed downloads", failed_df.select("source_id", "http_status", "error_text")
    )


def _build(args: Namespace) -> None:
    """Build and save every panel, from the snapshot store or directly from a raw file directory."""
    workspace = _resolve_workspace(args)
    catalog = _load_catalog(args)
    if args.raw_folder:
        selected_files = raw_folder.read_selected_files(catalog, args.raw_folder)
    else:
        selected_files = store.SnapshotStore(workspace).chosen()
    row_count = panels.build(workspace, catalog, selected_files).count()
    print(f"Saved {row_count} panel rows; the report command publishes them")
    _warn_if_not_empty("Panels left out", panels.get_problems_table(workspace).read())


def _report(args: Namespace) -> None:
    """Publish chart data, the summary and the exports from the saved panel."""
    workspace = _resolve_workspace(args)
    editions.publish_all(workspace)
    print(f"The exports are listed in {workspace.pointer}")


def _refresh(args: Namespace) -> None:
    """Run the nightly job: download, build and report."""
    workspace = _resolve_workspace(args)
    catalog = _load_catalog(args)
    responses_df = _resolve_service(args)(build_catalog_requests(catalog))
    refresh.run_nightly_refresh(workspace, catalog, responses_df)
    print(f"The exports are listed in {workspace.pointer}")
    failed_df = workspace.table("failed_downloads").read()
    _warn_if_not_empty(
        "Failed downloads", failed_df.select("source_id", "http_status", "error_text")
    )
    _warn_if_not_empty("Panels left out", panels.get_problems_table(workspace).read())


def _update(args: Namespace) -> None:
    """Download and rebuild the given panels on demand, leaving the others unchanged."""
    workspace = _resolve_workspace(args)
    catalog = _load_catalog(args)
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    rows = [
        (run_id, panel_id, now, ALL_SOURCES)
        for run_id, panel_id in enumerate(args.panels)
    ]
    runs_df = _get_spark().createDataFrame(rows, SCHEMAS["fetch_runs"])
    responses_df = _resolve_service(args)(get_requested_sources(runs_df, catalog))
    refresh.run_on_demand_refresh(workspace, catalog, runs_df, responses_df).drop(
        "run_id"
    ).show(len(rows))
    failed_df = workspace.table("update_warnings").read()
    _warn_if_not_empty(
        "Failed downloads", failed_df.select("source_id", "http_status", "error_text")
    )


def _catch_up(args: Namespace) -> None:
    """Backfill incomplete nightly runs from a response log, up to and including yesterday."""
    responses_df = (
        _get_spark().read.schema(SCHEMAS["fetch_responses"]).parquet(args.responses)
    )
    past_responses_df = responses_df.filter(
        fetch_day() < datetime.now(timezone.utc).date()
    )
    completed_runs = refresh.BackfillJob(
        _resolve_workspace(args), _load_catalog(args), past_responses_df
    ).run()
    print(f"Finished {len(completed_runs)} nights")


def _show_panel(args: Namespace) -> None:
    """Print a saved panel's latest date, summary, ladder messages and recessions."""
    keys_df = (
        _get_spark().range(args.panel, args.panel + 1, numPartitions=1).toDF("panel_id")
    )
    panel = panels.get_panel_table(_resolve_workspace(args)).read_keys(keys_df)
    last_date = panel.agg(F.max("obs_date")).first()[0]
    if last_date is None:
        raise MissingDataError(f"panel {args.panel} has no saved rows")
    print(f"Panel {args.panel} as of {last_date}")
    summarize(panel, EXTENDED_LABELS, args.unit).orderBy("ord").drop(
        "panel_id", "ord"
    ).show()
    for message in build_ladder_messages(panel, args.unit).take(1):
        print(*filter(None, [message.caption, message.warning]), sep="\n")
    spans_df = window_recession_spans(panel, [args.range]).orderBy("span_start")
    _warn_if_not_empty(
        f"Recessions in the last {args.range}", spans_df.drop("panel_id", "range_label")
    )


def _stream(args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a directory."""
    job = STREAM_JOBS[args.job](_resolve_workspace(args))
    if args.once:
        job.drain(args.inbox, args.files_per_batch)
        job.read().show(truncate=False)
    else:
        job.start(job.follow(args.inbox, args.files_per_batch)).awaitTermination()


def _list_superseded_versions(args: Namespace) -> None:
    """List the directories of superseded table versions, which a retention policy may delete."""
    for path in _resolve_workspace(args).superseded():
        print(path)


def _list_queries(args: Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:26}{query.__doc__.splitlines()[0]}")


def _run_query(args: Namespace) -> None:
    """Run a built-in query on a directory of input tables."""
    result_df = all_queries()[args.name](_get_spark(), args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="spreadloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    workspace_opts, catalog_opts, service_opts = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    workspace_help = "the folder in which the jobs keep their tables"
    workspace_opts.add_argument("workspace", help=workspace_help)
    catalog_opts.add_argument(
        "--catalog", help="a Parquet catalog; by default the one US panel"
    )
    service_opts.add_argument(
        "--url", help=f"where to download {{source_id}} from; else {URL_SETTING}"
    )
    service_opts.add_argument(
        "--connections", type=int, help="the most downloads at one time"
    )

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("import-raw", _import_raw, workspace_opts).add_argument("folder")
    add_command("export-raw", _export_raw, workspace_opts).add_argument("folder")
    fetch_parser = add_command(
        "fetch", _fetch, workspace_opts, catalog_opts, service_opts
    )
    fetch_parser.add_argument(
        "--series", default=ALL_SOURCES, help="ALL or comma-separated source ids"
    )
    add_command("build", _build, workspace_opts, catalog_opts).add_argument(
        "--raw-folder"
    )
    add_command("report", _report, workspace_opts)
    refresh_parser = add_command("refresh", _refresh, catalog_opts, service_opts)
    refresh_parser.add_argument(
        "workspace", nargs="?", help=f"{workspace_help}; else {WORKSPACE_CONF_KEY}"
    )
    update_parser = add_command(
        "update", _update, workspace_opts, catalog_opts, service_opts
    )
    update_parser.add_argument("panels", type=int, nargs="+", metavar="PANEL_ID")
    add_command("catch-up", _catch_up, workspace_opts, catalog_opts).add_argument(
        "responses"
    )
    show_parser = add_command("show", _show_panel, workspace_opts)
    show_parser.add_argument("--panel", type=int, default=1)
    show_parser.add_argument("--range", choices=RANGE_YEARS, default="5Y")
    show_parser.add_argument("--unit", choices=UNIT_FACTORS, default="bps")
    stream_parser = add_command("stream", _stream, workspace_opts)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument("inbox")
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--once", action="store_true", help="stop when the inbox is worked off"
    )
    add_command("superseded", _list_superseded_versions, workspace_opts)
    add_command("queries", _list_queries)
    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument("tables")
    query_parser.add_argument(
        "--output", help="a new folder for the result; otherwise it is previewed"
    )
    return parser


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _resolve_workspace(args: Namespace) -> Workspace:
    """Resolve the workspace from the CLI argument, then Spark config, then the warehouse directory."""
    conf = _get_spark().conf
    default_path = f"{conf.get('spark.sql.warehouse.dir')}/spreadloom"
    return Workspace(
        _get_spark(), args.workspace or conf.get(WORKSPACE_CONF_KEY, default_path)
    )


def _resolve_service(args: Namespace) -> DownloadService:
    """Create the download service from ``--url``, then config, then the built-in catalog's URL."""
    default_url = None if args.catalog else US_URL
    return live_service(
        args.url or get_url_template(_get_spark(), default_url), args.connections
    )


def _load_catalog(args: Namespace) -> DataFrame:
    if args.catalog:
        return _get_spark().read.schema(SCHEMAS["series_catalog"]).parquet(args.catalog)
    return build_us_catalog(_get_spark())


def _warn_if_not_empty(title: str, df: DataFrame) -> None:
    """Print the title, row count and a preview of ``df`` if it has any rows."""
    if count := df.count():
        print(f"{title}: {count}")
        df.show(truncate=100)
