"""Tests for streaming job output after each micro-batch and after crash recovery."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from spreadloom.plans import streams
from spreadloom.plans.reports import CURRENT_SUMMARY_SQL
from spreadloom.sources.workspace import Workspace
from spreadloom.streaming import snapshots, updates
from tests.helpers import (
    assert_tables_equal,
    make_csv_text,
    nth_day,
    process_input_batch,
    run_duckdb_query,
    timestamp_at_hour,
    collect_sorted_rows,
    make_snapshot_rows,
)

REFERENCE_SQL_BY_JOB = {
    snapshots.FetchHealth: streams.FETCH_HEALTH_SQL,
    snapshots.LiveSummary: CURRENT_SUMMARY_SQL,
    snapshots.SnapshotIngest: streams.SOURCE_SERIES_SQL,
    updates.LadderMonitor: streams.LADDER_MONITOR_SQL,
    updates.LatestValues: streams.LATEST_VALUES_SQL,
    updates.LiveSpread: streams.LIVE_SPREAD_SQL,
    updates.SilentSeries: streams.SILENT_SERIES_SQL,
    updates.UpdateLog: streams.UPDATE_LOG_SQL,
    updates.ZScoreAlerts: streams.ZSCORE_ALERTS_SQL,
}


def update(update_id, series, obs_day, value, hours=0, withdrawn=False):
    obs_date = obs_day and nth_day(obs_day)
    return (
        update_id,
        1,
        series,
        obs_date,
        value,
        withdrawn,
        timestamp_at_hour(hours),
        timestamp_at_hour(hours),
    )


def run_with_a_crash(spark, kind, folder, odd_dir):
    """Process two overlapping batches, deleting the first one's checkpoint commit to simulate a crash."""
    source_table = pq.read_table(f"{odd_dir}/{kind.source}.parquet")
    process_input_batch(
        kind(Workspace(spark, str(folder))), source_table.slice(len(source_table) // 3)
    )
    for commit_file in list((folder / kind.name / "checkpoint" / "commits").iterdir()):
        commit_file.unlink()
    return process_input_batch(
        kind(Workspace(spark, str(folder))),
        source_table.slice(0, len(source_table) // 2),
    ).toArrow()


@pytest.fixture(scope="module")
def crashed_runs(spark, odd_dir, tmp_path_factory):
    job_dirs = {
        job_cls: tmp_path_factory.mktemp(job_cls.name)
        for job_cls in REFERENCE_SQL_BY_JOB
    }
    with ThreadPoolExecutor(5) as pool:
        yield {
            job_cls: pool.submit(
                run_with_a_crash, spark, job_cls, job_dirs[job_cls], odd_dir
            )
            for job_cls in REFERENCE_SQL_BY_JOB
        }


@pytest.mark.parametrize("kind", REFERENCE_SQL_BY_JOB)
def test_replayed_batch_and_duplicate_rows_are_counted_once(
    crashed_runs, odd_dir, kind
):
    assert_tables_equal(
        crashed_runs[kind].result(),
        run_duckdb_query(odd_dir, REFERENCE_SQL_BY_JOB[kind]),
    )


def test_withdrawal_restores_previous_value_and_survives_compaction(
    workspace, monkeypatch
):
    monkeypatch.setattr("spreadloom.sources.saved.COMPACT_AFTER", 1)
    job = updates.LatestValues(workspace)
    latest_df = process_input_batch(
        job, [update(1, "IG_OAS", 1, 1.0), update(2, "IG_OAS", 2, 3.0)]
    )
    assert collect_sorted_rows(latest_df, "obs_date", "change") == [(nth_day(2), 2.0)]
    latest_df = process_input_batch(
        job, [update(4, "IG_OAS", 2, None, hours=9, withdrawn=True)]
    )
    assert collect_sorted_rows(latest_df, "obs_date", "change") == [(nth_day(1), None)]
    latest_df = process_input_batch(job, [update(3, "IG_OAS", 2, 7.0, hours=5)])
    assert collect_sorted_rows(latest_df, "obs_date", "change") == [(nth_day(1), None)]
    assert process_input_batch(
        job, [update(5, "IG_OAS", 1, None, withdrawn=True)]
    ).isEmpty()


def test_correction_clears_ladder_breach(workspace):
    job = updates.LadderMonitor(workspace)
    breaches_df = process_input_batch(
        job, [update(1, "AAA_OAS", 1, 2.0), update(2, "A_OAS", 1, 1.0)]
    )
    assert collect_sorted_rows(breaches_df, "better_bucket", "worse_bucket") == [
        ("AAA_OAS", "A_OAS")
    ]
    assert process_input_batch(job, [update(3, "AAA_OAS", 1, 0.5)]).isEmpty()


def test_late_update_shortens_gap_and_any_update_advances_stream_time(workspace):
    job = updates.SilentSeries(workspace)
    gaps_df = process_input_batch(
        job, [update(1, "DGS2", 1, 1.0), update(2, "DGS2", 1, 1.0, hours=150)]
    )
    assert collect_sorted_rows(gaps_df, "silent_from", "resumed_at") == [
        (timestamp_at_hour(0), timestamp_at_hour(150))
    ]
    gaps_df = process_input_batch(
        job, [update(3, "DGS2", None, None, hours=50), update(4, "X", 1, 1.0, 300)]
    )
    assert collect_sorted_rows(
        gaps_df, "silent_from", "resumed_at", "silent_seconds"
    ) == [
        (timestamp_at_hour(50), timestamp_at_hour(150), 100 * 3600),
        (timestamp_at_hour(150), None, 150 * 3600),
    ]


def test_invalid_updates_are_quarantined_with_reason(workspace):
    job = updates.UpdateLog(workspace)
    process_input_batch(
        job,
        [
            update(1, "DGS2", 1, None),
            update(2, "DGS2", None, 1.0),
            update(3, "X", 1, 1.0),
        ],
    )
    assert collect_sorted_rows(job.log(), "update_id") == [(1,)]
    reasons = collect_sorted_rows(job.quarantine(), "update_id", "reason")
    assert reasons == [(2, "no_date"), (3, "unknown_series")]


def test_only_higher_priority_file_replaces_series(workspace):
    job = snapshots.SnapshotIngest(workspace)

    def ingest_and_collect(file_name, content):
        return collect_sorted_rows(
            process_input_batch(job, [("A", file_name, content, timestamp_at_hour(0))]),
            "obs_date",
            "value",
        )

    assert ingest_and_collect("latest.csv", make_csv_text(1, 2)) == [
        (nth_day(1), 1),
        (nth_day(2), 2),
    ]
    assert ingest_and_collect("A_2.csv", make_csv_text(5)) == [(nth_day(1), 5)]
    assert ingest_and_collect("A_1.csv", make_csv_text(7, 8, 9)) == [(nth_day(1), 5)]
    assert ingest_and_collect("A_3.csv", "") == []


def test_one_year_high_excludes_superseded_snapshot(workspace):
    job = snapshots.LiveSummary(workspace)
    summary_df = process_input_batch(
        job, make_snapshot_rows("IG_OAS", [1.0, 9.0], fetched=nth_day(5))
    )
    assert collect_sorted_rows(summary_df, "high_1y") == [(9.0,)]
    summary_df = process_input_batch(
        job, make_snapshot_rows("IG_OAS", [2.0], fetched=nth_day(6))
    )
    assert collect_sorted_rows(summary_df, "high_1y") == [(2.0,)]
