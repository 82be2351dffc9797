"""Test that incremental updates propagate to all outputs and limit I/O to the affected data."""

import json
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyarrow import csv, parquet
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from spreadloom.jobs import editions, panels, refresh, report
from spreadloom.jobs.store import SnapshotStore
from spreadloom.operators import panel
from spreadloom.sources.indexed import FILE_BYTES_SETTING
from spreadloom.streaming.snapshots import LiveSummary
from spreadloom.streaming.updates import LiveSpread
from tests.helpers import (
    make_catalog,
    make_csv_text,
    get_data_files,
    nth_day,
    process_input_batch,
    timestamp_at_hour,
    get_plan_text,
    make_raw_files,
    make_response,
    collect_sorted_rows,
    settings,
    make_snapshot_rows,
    table,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def read_as_external_consumer(workspace):
    """Return the published edition and summary rows, resolved from current.json without Spark."""
    pointer = json.loads(Path(workspace.folder, "current.json").read_text())
    export = pointer["exports"]["summary_csv"]
    manifests = duckdb.read_parquet(
        [f"{folder}/*.parquet" for folder in export["manifests"]]
    )
    latest_files = manifests.aggregate("panel_id, arg_max_null(file, version) AS file")
    rows = []
    for panel_id, file in latest_files.filter("file IS NOT NULL").fetchall():
        panel_rows = duckdb.read_csv(f"{export['folder']}/{file}").filter(
            f"panel_id = {panel_id}"
        )
        rows += panel_rows.select("panel_id, Current").fetchall()
    return pointer["edition"], sorted(rows)


def count_rows_on_disk(workspace, name):
    """Count the rows in a table's data files across all versions, excluding manifests."""
    files = Path(workspace.path(name)).glob("**/part-*")
    readers = {".csv": csv.read_csv, ".parquet": parquet.read_metadata}
    return sum(
        readers[f.suffix](f).num_rows for f in files if f.parent.name != "manifest"
    )


@contextmanager
def other_files_unreadable(wanted, *tables):
    """Temporarily corrupt every data file that contains none of the `wanted` keys."""
    wanted_files = {
        Path(t.path, file)
        for t in tables
        for (file,) in collect_sorted_rows(t.manifest(wanted), "file")
    }
    all_files = {file for t in tables for file in Path(t.path).glob("*/rows/*/part-*")}
    backups = {file: file.read_bytes() for file in all_files - wanted_files}
    assert len(backups) > 3 * len(wanted_files)
    for file in backups:
        file.write_bytes(b"unreadable")
    yield
    for file, content in backups.items():
        file.write_bytes(content)


def test_on_demand_refresh_propagates_to_all_outputs(spark, workspace):
    SnapshotStore(workspace).put(
        make_raw_files(spark, *[(s, "latest.csv", make_csv_text(1)) for s in "ABC"])
    )
    catalog = make_catalog(
        spark, *[(n, source, "IG_OAS") for n, source in enumerate("ABC", 1)]
    )
    refresh.run_nightly_refresh(workspace, catalog, table(spark, "fetch_responses", []))
    assert read_as_external_consumer(workspace) == (1, [(1, 1), (2, 1), (3, 1)])

    runs = table(
        spark,
        "fetch_runs",
        [(1, 1, timestamp_at_hour(0), None), (2, 2, timestamp_at_hour(0), None)],
    )
    duplicate_date_csv = make_csv_text(1) + f"{nth_day(1)},2"
    rows = [
        make_response(1, "A", 1, make_csv_text(4, 5)),
        make_response(2, "B", 1, duplicate_date_csv, run_id=2),
    ]
    refresh.run_on_demand_refresh(
        workspace, catalog, runs, table(spark, "fetch_responses", rows)
    )
    editions.publish_incremental(workspace)
    assert read_as_external_consumer(workspace) == (2, [(1, 5), (3, 1)])

    saved_rows = collect_sorted_rows(
        panels.get_panel_table(workspace).read(), *panels.PANEL_FIELDS
    )
    assert [row[:3] for row in saved_rows] == [
        (1, nth_day(1), 4),
        (1, nth_day(2), 5),
        (3, nth_day(1), 1),
    ]
    assert collect_sorted_rows(panels.load_panel_csv(workspace)) == saved_rows
    assert (
        collect_sorted_rows(editions.read_export(workspace, "panel_parquet"))
        == saved_rows
    )
    points = report.get_report_table(workspace, "points").read()
    assert set(collect_sorted_rows(points, "panel_id", "value")) == {
        (1, 4),
        (1, 5),
        (3, 1),
    }
    assert collect_sorted_rows(
        panels.get_problems_table(workspace).read(), "panel_id"
    ) == [(2,)]

    panels.panel_csv(workspace).overwrite(panels.panel_csv(workspace).read())
    assert workspace.superseded() == []


def test_updating_one_percent_of_panels_writes_one_percent_of_each_export(
    spark, workspace
):
    files = make_raw_files(
        spark, *[(f"S{n}", "latest.csv", make_csv_text(1, 2, 3)) for n in range(200)]
    )
    catalog = make_catalog(spark, *[(n, f"S{n}", "IG_OAS") for n in range(200)])
    SnapshotStore(workspace).put(files)
    refresh.run_nightly_refresh(workspace, catalog, table(spark, "fetch_responses", []))
    initial_counts = {"panel": 600, "panel_csv": 600, "report/summary_csv": 200}
    assert {
        name: count_rows_on_disk(workspace, name) for name in initial_counts
    } == initial_counts

    runs = table(
        spark, "fetch_runs", [(n, n, timestamp_at_hour(0), None) for n in (7, 150)]
    )
    rows = [
        make_response(n, f"S{n}", 1, make_csv_text(4, 5, 6), run_id=n) for n in (7, 150)
    ]
    refresh.run_on_demand_refresh(
        workspace, catalog, runs, table(spark, "fetch_responses", rows)
    )
    assert [
        count_rows_on_disk(workspace, name) - before
        for name, before in initial_counts.items()
    ] == [6, 6, 2]
    assert read_as_external_consumer(workspace) == (
        2,
        [(n, 6 if n in (7, 150) else 3) for n in range(200)],
    )


def test_failed_export_preserves_edition_and_recovers_on_retry(
    spark, workspace, monkeypatch
):
    store = SnapshotStore(workspace)
    catalog = make_catalog(spark, (1, "A", "IG_OAS"))
    store.put(make_raw_files(spark, ("A", "A_1.csv", make_csv_text(1))))
    refresh.run_nightly_refresh(workspace, catalog, table(spark, "fetch_responses", []))
    store.put(make_raw_files(spark, ("A", "A_2.csv", make_csv_text(-777))))
    panels.rebuild_panels(
        workspace, panels.prepare_panel_draft(workspace, catalog, catalog)
    )
    add_header = panels.with_csv_header
    failing_filter = "if(ig_oas = -777, raise_error('disk full'), true)"
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="disk full"
    ):
        patch.setattr(
            panels, "with_csv_header", lambda df: add_header(df.filter(failing_filter))
        )
        editions.publish_incremental(workspace)
    assert report.summary_csv(workspace).version() == 2 and read_as_external_consumer(
        workspace
    ) == (1, [(1, 1)])
    assert collect_sorted_rows(
        editions.read_export(workspace, "panel_parquet"), "ig_oas"
    ) == [(1,)]
    editions.publish_incremental(workspace)
    assert read_as_external_consumer(workspace) == (2, [(1, -777)])


def test_batch_reads_only_state_files_of_affected_panels(spark, workspace):
    job = LiveSummary(workspace)
    with settings(spark, {FILE_BYTES_SETTING: "400"}):
        process_input_batch(
            job,
            [
                row
                for n in range(20)
                for row in make_snapshot_rows("IG_OAS", [1], n, nth_day(5))
            ],
        )
    with other_files_unreadable(table(spark, "panel_id bigint", [(7,)]), job.evidence):
        process_input_batch(job, make_snapshot_rows("IG_OAS", [2], 7, nth_day(6)))
    summary = collect_sorted_rows(job.read(), "panel_id", "current_value")
    assert summary == [(n, 2 if n == 7 else 1) for n in range(20)]


def test_batch_updating_few_panels_has_low_write_amplification(workspace):
    def make_updates(panel_ids, days, hours):
        points = [
            (n, "IG_OAS", nth_day(day), float(hours)) for n in panel_ids for day in days
        ]
        return [
            (n, *point, False, timestamp_at_hour(hours), timestamp_at_hour(hours))
            for n, point in enumerate(points)
        ]

    job = LiveSpread(workspace)
    process_input_batch(job, make_updates(range(200), range(30), hours=1))
    initial_count = count_rows_on_disk(workspace, job.name)
    result = process_input_batch(job, make_updates(range(0, 200, 20), [5], hours=2))
    assert count_rows_on_disk(workspace, job.name) - initial_count <= 1.1 * 10 * 30
    assert collect_sorted_rows(result.groupBy("ig_oas").count()) == [(1, 5990), (2, 10)]


def test_merge_reads_only_files_of_affected_panels(spark, workspace):
    initial_rows = [
        row
        for n in range(20)
        for row in make_snapshot_rows("IG_OAS", [1, 2], n, nth_day(5))
    ]
    updates_df = table(
        spark, "observations", make_snapshot_rows("IG_OAS", [1, 3], 7, nth_day(9))
    )
    with settings(spark, {FILE_BYTES_SETTING: "500"}):
        panels.save_filled_panels(workspace, table(spark, "observations", initial_rows))
    with other_files_unreadable(
        updates_df, *map(workspace.indexed, ["filled", "sightings"])
    ):
        changes = panels.merge_snapshots(workspace, updates_df, nth_day(5))
        assert collect_sorted_rows(changes, "panel_id", "obs_date", "ig_oas") == [
            (7, nth_day(2), 3)
        ]
    assert (
        len(get_data_files(changes)) == 2
        and count_rows_on_disk(workspace, "filled") == 42
    )


@pytest.fixture
def observations(spark):
    earlier = make_snapshot_rows(
        "IG_OAS", [1, 2], fetched=nth_day(5)
    ) + make_snapshot_rows("HY_OAS", [3], fetched=nth_day(5))
    later = make_snapshot_rows(
        "IG_OAS", [1, 7], fetched=nth_day(9)
    ) + make_snapshot_rows("IG_OAS", [4], 2, nth_day(9))
    return table(spark, "observations", earlier + later)


def test_merge_does_not_require_earlier_snapshots(workspace, observations):
    is_later = col("snapshot_date") > nth_day(5)
    panels.save_filled_panels(workspace, observations.filter(~is_later))
    changes = panels.merge_snapshots(
        workspace, observations.filter(is_later), nth_day(5)
    )
    assert collect_sorted_rows(
        changes, "panel_id", "obs_date", "action", "ig_oas", "hy_oas"
    ) == [
        (1, nth_day(2), "update", 7, 3),
        (2, nth_day(1), "insert", 4, None),
    ]


def test_saved_panels_are_filtered_out_before_alignment(spark, workspace, observations):
    first_panel = panel.build_complete_panel(
        panel.align_series(observations.filter("panel_id = 1"))
    )
    panels.get_panel_table(workspace).overwrite(first_panel)
    with settings(spark, NO_BROADCASTS):
        result = panels.load_or_build_panels(workspace, observations)
        above_join, below_join = get_plan_text(result).split("LeftSemi")
        assert collect_sorted_rows(result, "panel_id", "origin") == [
            (1, "saved"),
            (1, "saved"),
            (2, "built"),
        ]
    assert "partial_max_by" in above_join and "max_by" not in below_join
    assert "_salt" in above_join.splitlines()[-1]


def test_sources_are_filtered_before_file_selection(spark, workspace):
    store = SnapshotStore(workspace)
    with settings(spark, {FILE_BYTES_SETTING: "1"}):
        store.put(
            make_raw_files(spark, *[(source, "latest.csv", "text") for source in "AB"])
        )
    selected_files = store.chosen(
        make_catalog(spark, (1, "A", "IG_OAS"), (2, "A", "IG_OAS"))
    )
    assert "partial_max" in get_plan_text(selected_files).split("LeftSemi")[0]
    assert (
        collect_sorted_rows(selected_files, "source_id") == [("A",)]
        and len(get_data_files(selected_files)) == 1
    )
