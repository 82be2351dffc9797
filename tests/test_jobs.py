"""Test job outputs, preservation of unaffected data, failure handling and recovery."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col

from spreadloom.errors import MissingDataError
from spreadloom.jobs import panels, refresh, report
from spreadloom.jobs.corrections import CorrectedValues
from spreadloom.jobs.store import SnapshotStore
from spreadloom.operators import panel, revisions
from spreadloom.operators.catalog import align_entries, panel_problems, resolve_entries
from spreadloom.operators.charts import MAIN_CHART
from spreadloom.operators.runs import with_positions
from spreadloom.plans import sql
from spreadloom.plans.common import SAVED_THROUGH, read_filled_panel, read_observations
from spreadloom.plans.history import UPSERT_SERIES_UPDATES_SQL
from spreadloom.plans.panels import FORWARD_FILL_SQL
from spreadloom.plans.reports import WINDOW_RECESSION_SPANS_SQL
from spreadloom.sources.inputs import read_input
from spreadloom.sources.workspace import Workspace
from tests.helpers import (
    assert_tables_equal,
    make_catalog,
    make_csv_text,
    nth_day,
    run_duckdb_query,
    timestamp_at_hour,
    make_observations,
    get_plan_text,
    make_raw_files,
    make_response,
    collect_sorted_rows,
    table,
)


def read_exported_files(workspace, name):
    """Return the lines of each file in the latest export."""
    file_names = collect_sorted_rows(
        workspace.indexed(name).manifest().select("file").distinct()
    )
    files = [Path(workspace.path(name), file) for (file,) in file_names]
    return [file.read_text(encoding="utf-8").splitlines() for file in files]


@pytest.fixture
def catalog(spark, workspace):
    """Return a catalog of two single-source panels and add their files to the snapshot store."""
    files = [(source, f"{source}_20250630.csv", make_csv_text(1)) for source in "AB"]
    SnapshotStore(workspace).put(make_raw_files(spark, *files))
    return make_catalog(spark, (1, "A", "IG_OAS"), (2, "B", "IG_OAS"))


def test_save_panel_overwrites_parquet_and_csv_outputs(spark, workspace, odd_dir):
    panels.save_panel(
        workspace,
        panel.build_complete_panel(
            panel.align_series(make_observations(spark, DGS5=[7.0]))
        ),
    )
    complete_df = panel.build_complete_panel(
        panel.align_series(read_observations(spark, odd_dir))
    )
    panels.save_panel(workspace, complete_df)
    parquet_rows = collect_sorted_rows(
        panels.get_panel_table(workspace).read(), *panels.PANEL_FIELDS
    )
    assert collect_sorted_rows(panels.load_panel_csv(workspace)) == parquet_rows
    assert parquet_rows == collect_sorted_rows(complete_df, *panels.PANEL_FIELDS)
    for header, *lines in read_exported_files(workspace, "panel_csv"):
        assert header.startswith("panel_id,DATE,IG_OAS,") and header.endswith(
            ",TWOS_TENS_Z90"
        )
        keys = [(int(line.split(",")[0]), line.split(",")[1]) for line in lines]
        assert keys == sorted(keys) and '"' not in "".join(lines)


def test_invalid_panels_are_reported_without_blocking_valid_panels(spark, workspace):
    contents = {
        "GOOD": make_csv_text(1),
        "TWICE": make_csv_text(1) + f"{nth_day(1)},1",
        "PAGE": "<html>",
    }
    selected_files = make_raw_files(
        spark, *[(source, "latest.csv", text) for source, text in contents.items()]
    )
    entries = [(1, "GOOD", "IG_OAS"), (2, "GOOD", "IG_OAS"), (2, "TWICE", "HY_OAS")]
    unusable_entries = [(3, "PAGE", "IG_OAS"), (3, "NO_FILES", "HY_OAS")]
    panels.build(
        workspace, make_catalog(spark, *entries, *unusable_entries), selected_files
    )
    problems = workspace.table("panel_problems").read()
    assert collect_sorted_rows(problems, "panel_id", "problem", "source_id") == [
        (2, "repeated_date", "TWICE"),
        (3, "no_usable_file", None),
    ]
    with pytest.raises(MissingDataError, match="no panel has a usable"):
        panels.build(workspace, make_catalog(spark, *unusable_entries), selected_files)
    assert collect_sorted_rows(
        panels.get_panel_table(workspace).read(), "panel_id"
    ) == [(1,)]


def test_panel_build_shuffles_once_and_validation_prunes_points_column(
    workspace, catalog
):
    entries = resolve_entries(catalog, SnapshotStore(workspace).chosen())
    assert (
        get_plan_text(panel.build_complete_panel(align_entries(entries))).count(
            "Exchange"
        )
        == 1
    )
    assert "points#" not in get_plan_text(panel_problems(entries))


def test_nightly_refresh_tolerates_failed_download_and_is_idempotent(
    spark, workspace, catalog
):
    rows = [
        make_response(1, "A", 1, make_csv_text(2, 3)),
        make_response(2, "B", 1, None, 503, error="busy"),
    ]
    for _ in range(2):
        published = refresh.run_nightly_refresh(
            workspace, catalog, table(spark, "fetch_responses", rows)
        )
        files = read_exported_files(workspace, "report/summary_csv")
        assert {lines[0] for lines in files} == {
            "panel_id,Metric,Current,1y High,1y Low"
        }
        assert sorted(line for lines in files for line in lines[1:]) == [
            "1,IG OAS,3.0,3.0,2.0",
            "2,IG OAS,1.0,1.0,1.0",
        ]
        assert published.charts.points.count() == 6
    assert collect_sorted_rows(
        workspace.table("failed_downloads").read(), "error_text"
    ) == [("busy",)]


def test_write_error_aborts_nightly_refresh_before_report(spark, workspace, catalog):
    Path(workspace.path("panel")).write_text(
        "a file where the table's folder should be"
    )
    with pytest.raises(Py4JJavaError):
        refresh.run_nightly_refresh(
            workspace, catalog, table(spark, "fetch_responses", [])
        )
    assert not workspace.table("report/summary").exists()


def test_publish_report_raises_without_saved_panel(workspace):
    with pytest.raises(MissingDataError, match="panel"):
        report.publish_report(workspace)


def test_on_demand_refresh_leaves_other_panels_unchanged(spark, workspace, catalog):
    catalog = catalog.union(
        make_catalog(spark, (2, "A", "HY_OAS"), (1, "DOWN", "DGS2"))
    )
    panels.build(workspace, catalog, SnapshotStore(workspace).chosen())
    runs = table(
        spark,
        "fetch_runs",
        [(1, 1, timestamp_at_hour(0), None), (2, 2, timestamp_at_hour(0), "B")],
    )
    rows = [
        make_response(1, "A", 1, make_csv_text(5, first_day=9)),
        make_response(2, "B", 1, "x", run_id=2),
    ]
    result = refresh.run_on_demand_refresh(
        workspace, catalog, runs, table(spark, "fetch_responses", rows)
    )
    assert collect_sorted_rows(result) == [(1, 1, 1, 1, nth_day(1), 1, nth_day(9), 1)]
    saved_df = (
        panels.get_panel_table(workspace)
        .read()
        .select("panel_id", "obs_date", "ig_oas", "hy_oas")
    )
    assert collect_sorted_rows(saved_df) == [
        (1, nth_day(9), 5.0, None),
        (2, nth_day(1), 1.0, 1.0),
    ]
    assert collect_sorted_rows(
        workspace.table("update_warnings").read(), "source_id"
    ) == [("DOWN",)]


def test_backfill_resumes_from_first_unrecorded_night(spark, workspace, catalog):
    bodies = [make_csv_text(2, 2), None, make_csv_text(1) + f"{nth_day(1)},1"]
    rows = [
        make_response(night, "A", 24 * night, body) for night, body in enumerate(bodies)
    ]
    first, second, third = (date(2025, 7, n) for n in (1, 2, 3))

    def create_job():
        reopened = Workspace(spark, workspace.folder)
        return refresh.BackfillJob(
            reopened, catalog, table(spark, "fetch_responses", rows)
        )

    assert create_job().run(should_stop=lambda night: night == third) == [first, second]
    assert panels.get_panel_table(workspace).read().count() == 2
    failing_job = create_job()
    with mock.patch.object(
        failing_job.record, "append", side_effect=OSError
    ), pytest.raises(OSError):
        failing_job.run()
    assert create_job().run() == [third]
    assert create_job().run() == []
    results = collect_sorted_rows(create_job().results(), "night", "status", "n_rows")
    assert results == [(first, "built", 2), (third, "rejected", 0)]
    assert panels.get_panel_table(workspace).read().isEmpty()


def test_backfill_retry_ignores_data_prefetched_for_next_night(
    spark, workspace, catalog
):
    bodies = [make_csv_text(2, 2), make_csv_text(3, 3, 3)]
    rows = [
        make_response(night, "A", 24 * night, body) for night, body in enumerate(bodies)
    ]
    job = refresh.BackfillJob(workspace, catalog, table(spark, "fetch_responses", rows))
    with mock.patch.object(job.record, "append", side_effect=OSError), pytest.raises(
        OSError
    ):
        job.run()
    assert collect_sorted_rows(job.store.chosen(), "file_name") == [
        ("A_20250701.csv",),
        ("B_20250630.csv",),
    ]
    first, second = job.run()
    assert collect_sorted_rows(job.results(), "night", "n_rows") == [
        (first, 2),
        (second, 3),
    ]


def test_missing_panels_are_built_without_being_saved(spark, workspace):
    observations = make_observations(spark, IG_OAS=[1.0])
    panel_table = panels.get_panel_table(workspace)
    assert collect_sorted_rows(
        panels.load_or_build_panels(workspace, observations), "origin"
    ) == [("built",)]
    assert not panel_table.exists()
    panel_table.overwrite(
        panel.build_complete_panel(panel.align_series(make_observations(spark)))
    )
    assert collect_sorted_rows(
        panels.load_or_build_panels(workspace, observations), "origin"
    ) == [("built",)]
    assert panel_table.read().isEmpty()
    with pytest.raises(MissingDataError, match="neither"):
        panels.load_or_build_panels(workspace, make_observations(spark, CCC_OAS=[1.0]))


def test_merge_snapshots_matches_full_rebuild_and_is_idempotent(
    spark, workspace, odd_dir
):
    observations = read_observations(spark, odd_dir)
    filled_table = panels.get_filled_table(workspace)
    initial_df = observations.filter(col("snapshot_date") <= SAVED_THROUGH)
    panels.save_filled_panels(workspace, initial_df)
    assert not panels.merge_snapshots(workspace, observations, SAVED_THROUGH).isEmpty()
    assert panels.merge_snapshots(workspace, observations, SAVED_THROUGH).isEmpty()
    expected = run_duckdb_query(odd_dir, FORWARD_FILL_SQL)
    assert_tables_equal(
        filled_table.read().select(expected.column_names).toArrow(), expected
    )


def test_upserts_can_be_batched_and_replayed(spark, workspace, odd_dir):
    values = CorrectedValues(workspace)
    updates = read_input(spark, odd_dir, "series_updates")
    values.reset(read_observations(spark, odd_dir))
    for batch_filter in ["update_id % 2 = 0", "update_id % 2 = 1", "update_id % 3 = 0"]:
        values.apply(updates.filter(batch_filter))
    assert_tables_equal(
        values.read().toArrow(), run_duckdb_query(odd_dir, UPSERT_SERIES_UPDATES_SQL)
    )
    invalid_df = updates.filter("obs_date IS NULL OR series = 'ig_oas'").distinct()
    assert collect_sorted_rows(
        values.set_aside.read(), "update_id"
    ) == collect_sorted_rows(invalid_df, "update_id")


def test_every_snapshot_can_be_rebuilt_from_history(spark, workspace, odd_dir):
    observations = read_observations(spark, odd_dir)
    history = workspace.table("history").overwrite(
        revisions.build_value_history(observations)
    )
    for (snapshot_date,) in collect_sorted_rows(
        observations.select("snapshot_date").distinct()
    ):
        as_of_cte = sql.build_observations_cte(
            f"(FROM observations WHERE snapshot_date <= '{snapshot_date}')"
        )
        expected = run_duckdb_query(
            odd_dir, f"{as_of_cte} SELECT * EXCLUDE snapshot_date FROM newest"
        )
        assert_tables_equal(
            revisions.get_history_as_of(history, snapshot_date).toArrow(), expected
        )


def test_chart_includes_recession_spans_in_its_window(spark, workspace, odd_dir):
    positioned_df = with_positions(read_filled_panel(spark, odd_dir))
    charts = report.publish_charts(workspace, positioned_df, [MAIN_CHART])
    panel_filter = (
        "panel_id IN (SELECT panel_id FROM held WHERE series IN ('IG_OAS', 'HY_OAS'))"
    )
    query = f"{WINDOW_RECESSION_SPANS_SQL} WHERE range_label = '5Y' AND {panel_filter}"
    expected = run_duckdb_query(odd_dir, query).drop_columns("range_label")
    assert_tables_equal(charts.spans.drop("chart").toArrow(), expected)


def test_serve_requests_deduplicates_views_and_records_rejection_reasons(
    spark, workspace
):
    options = [
        (1, None, None),
        (1, "5Y", "bps"),
        (1, "10Y", "%"),
        (1, "1Y", "%"),
        (2, None, None),
    ]
    rows = [
        (request_id, panel_id, timestamp_at_hour(0), label, unit, None, None, None)
        for request_id, (panel_id, label, unit) in enumerate(
            [*options, (None, None, None)]
        )
    ]
    filled_df = panel.build_filled_panel(
        make_observations(spark, IG_OAS=[1.0, 2.0], USREC=[1, 0])
    )
    responses = report.serve_requests(
        workspace, filled_df, table(spark, "view_requests", rows * 2)
    )
    assert collect_sorted_rows(responses, "request_id", "end_value", "n_spans") == [
        (0, 200, 1),
        (1, 200, 1),
    ]

    def read_output(name, *columns):
        return collect_sorted_rows(workspace.table(f"views/{name}").read(), *columns)

    assert read_output("lines", "chart", "series") == [("main", "IG_OAS")]
    assert read_output("points", "ig_oas") == [(100,), (200,)]
    assert read_output("spans", "span_start", "span_end") == [(nth_day(1), nth_day(2))]
    assert read_output("set_aside", "request_id", "reason") == [
        (2, "unknown_range_label"),
        (3, "unknown_unit"),
        (4, "no_panel_data"),
        (5, "no_panel_data"),
    ]
