"""Tests for fetching and storing downloads, using local files or mocks instead of the network."""

import io
import json
import random
import shutil
from itertools import groupby
from pathlib import Path
from unittest import mock
from urllib.error import HTTPError

import pytest

from spreadloom.jobs import store
from spreadloom.operators import downloads
from spreadloom.operators.streaks import compute_failure_streaks
from spreadloom.sources import commits, service
from spreadloom.sources.inputs import read_input
from tests.helpers import (
    make_catalog,
    make_csv_text,
    make_raw_files,
    make_response,
    collect_sorted_rows,
    table,
)


@pytest.mark.parametrize(
    ("trouble", "status", "reason"),
    [
        (
            HTTPError("http://example.invalid", 503, "Busy", {}, io.BytesIO()),
            503,
            "Busy",
        ),
        (TimeoutError("timed out"), None, "timed out"),
        (ConnectionResetError("reset"), None, "reset"),
    ],
)
def test_failed_download_is_reported_without_retry(trouble, status, reason):
    with mock.patch("urllib.request.urlopen", side_effect=trouble) as urlopen:
        response = service.download("http://example.invalid")
    urlopen.assert_called_once_with("http://example.invalid", timeout=30)
    assert (response.http_status, response.body) == (status, None)
    assert reason in response.error_text


def test_builds_requests_from_catalog_or_explicit_ids(spark):
    catalog_df = make_catalog(
        spark, (1, "A", "IG_OAS"), (2, "A", "IG_OAS"), (2, "B", "HY_OAS")
    )
    assert collect_sorted_rows(
        downloads.build_catalog_requests(catalog_df), "source_id"
    ) == [("A",), ("B",)]
    requests_df = downloads.build_catalog_requests(catalog_df, " Z ,,all,Z")
    assert collect_sorted_rows(requests_df, "source_id") == [("Z",), ("all",)]


def test_live_downloads_are_stored_byte_for_byte_despite_failures(
    spark, workspace, tmp_path
):
    bodies = {
        "A B": b"DATE,X\r\n2024-01-01,1",
        "EMPTY": b"",
        "LATIN": "écart".encode("latin-1"),
    }
    for source_id, body in bodies.items():
        (tmp_path / f"{source_id}.csv").write_bytes(body)
    requests_df = downloads.build_catalog_requests(
        make_catalog(spark), "A B,GONE,EMPTY,LATIN"
    )
    live_service = service.live_service(
        f"{tmp_path.as_uri()}/{{source_id}}.csv", connections=2
    )
    outcomes_df = store.fetch_sources(workspace, requests_df, live_service)
    [failure] = outcomes_df.filter("status != 'ok'").collect()
    assert failure.source_id == "GONE" and "No such file" in failure.error_text
    stored_df = (
        store.SnapshotStore(workspace)
        .chosen()
        .join(outcomes_df, ["source_id", "file_name"])
    )
    assert (
        dict(collect_sorted_rows(stored_df.selectExpr("source_id", "binary(content)")))
        == bodies
    )


def test_merging_responses_is_idempotent(spark, workspace):
    snapshot_store = store.SnapshotStore(workspace)
    snapshot_store.put(
        make_raw_files(
            spark, ("A", "A_20250701.csv", "zzz"), ("B", "B_20250630.csv", "kept")
        )
    )
    rows = [
        make_response(1, "A", 9, "late"),
        make_response(2, "A", 1, "x"),
        make_response(3, "B", 1, "", 500),
    ]
    for _ in range(2):
        snapshot_store.merge(table(spark, "fetch_responses", rows))
        assert collect_sorted_rows(
            snapshot_store.files.read(), "file_name", "content"
        ) == [
            ("A_20250701.csv", "late"),
            ("B_20250630.csv", "kept"),
            ("latest.csv", "late"),
        ]
        assert collect_sorted_rows(snapshot_store.chosen(), "content") == [
            ("kept",),
            ("late",),
        ]


def test_selected_file_is_unchanged_by_compaction_and_lower_ranked_files(
    spark, workspace
):
    snapshot_store = store.SnapshotStore(workspace)
    snapshot_store.put(make_raw_files(spark, ("A", "A_2.csv", "replaced")))
    snapshot_store.put(make_raw_files(spark, ("A", "A_2.csv", "best")))
    with mock.patch("spreadloom.sources.saved.COMPACT_AFTER", 1):
        snapshot_store.put(make_raw_files(spark, ("A", "A_1.csv", "lesser")))
    assert workspace.superseded()
    assert collect_sorted_rows(snapshot_store.chosen(), "content") == [("best",)]


def test_filesystem_calls_per_put_do_not_grow_with_commit_log(
    spark, workspace, monkeypatch
):
    files_df = make_raw_files(spark, ("A", "A_1.csv", "text"))
    spies = []
    call_counts = []
    for name in ("read_note", "matching_paths", "folder_bytes"):
        spy = mock.Mock(wraps=getattr(commits, name))
        monkeypatch.setattr(commits, name, spy)
        spies.append(spy)
    store.SnapshotStore(workspace).put(files_df)
    for version in (20, 200):
        # Simulate the intermediate puts by copying the first commit log entry.
        for log_dir in Path(workspace.folder).glob("store/*/_log"):
            first_entry = json.loads((log_dir / "00000001.json").read_text())
            for prior_version in range(2, version):
                (log_dir.parent / f"{prior_version:08d}-append").mkdir(exist_ok=True)
                (log_dir / f"{prior_version:08d}.json").write_text(
                    json.dumps(first_entry | {"number": prior_version})
                )
            shutil.copy(
                log_dir / f"{version - 10:08d}.json", log_dir / "checkpoint.json"
            )
            for checksum_file in log_dir.glob(".*.crc"):
                checksum_file.unlink()
        for spy in spies:
            spy.reset_mock()
        snapshot_store = store.SnapshotStore(workspace)
        snapshot_store.put(files_df)
        call_counts.append(
            [
                sum(workspace.folder in c.args[1] for c in s.call_args_list)
                for s in spies
            ]
        )
        assert snapshot_store.files.version() == version
    assert call_counts[0] == call_counts[1] and call_counts[1][1:] == [0, 2]


def test_upsert_into_empty_store_inserts_all_downloads(spark, workspace):
    responses_df = table(spark, "fetch_responses", [make_response(1, "A", 1, "é")])
    listing_df = store.upsert_downloads(workspace, responses_df)
    assert collect_sorted_rows(listing_df, "action", "n_bytes") == [
        ("added", 2),
        ("added", 2),
    ]


def test_saves_deduplicated_failures_for_known_runs(spark, workspace):
    failure = make_response(1, "A", 1, None, None, error="timed out")
    rows = [
        failure,
        failure,
        make_response(2, "B", 1, "x"),
        make_response(3, "C", 1, "x", 404, run_id=9),
    ]
    runs_df = table(spark, "run_id bigint", [(1,)])
    written_df = store.save_failed_downloads(
        workspace, table(spark, "fetch_responses", rows), runs_df
    )
    assert collect_sorted_rows(written_df, "run_id", "source_id", "error_text") == [
        (1, "A", "timed out")
    ]


def test_failure_streaks_merge_across_minute_boundaries(spark):
    rng = random.Random(5)
    rows, expected = [], []
    for source in range(30):
        failure_flags = [rng.random() < (source + 1) / 30 for _ in range(60)] + [
            source == 0
        ]
        hours = sorted(rng.randrange(40) / 200 for _ in failure_flags)
        for hour, is_failure in zip(hours, failure_flags):
            rows.append(
                make_response(
                    len(rows), f"{source:02}", hour, None if is_failure else "x"
                )
            )
        streaks = [
            len(list(group))
            for is_failure, group in groupby(failure_flags)
            if is_failure
        ]
        expected.append(
            (f"{source:02}", max(streaks), streaks[-1] if failure_flags[-1] else 0)
        )
    result_df = compute_failure_streaks(
        table(spark, "fetch_responses", rows), make_catalog(spark)
    )
    assert (
        collect_sorted_rows(result_df, "source_id", "longest_streak", "current_streak")
        == expected
    )


def test_audit_quarantines_malformed_lines(spark, workspace):
    # The value and the date are intentionally invalid.
    store.audit_files(
        workspace,
        make_raw_files(
            spark, ("A", "notes.csv", make_csv_text(1, "NA", ".") + "\nbad,1")
        ),
    )
    assert collect_sorted_rows(workspace.table("quarantined_lines").read()) == [
        ("A", "notes.csv", 2, "bad_value", "2024-01-02", "NA"),
        ("A", "notes.csv", 4, "bad_date", "bad", "1"),
    ]


def test_restores_all_daily_files_from_archive(spark, workspace, odd_dir):
    files_df = read_input(spark, odd_dir, "snapshot_files")
    archive_df = store.archive_files(workspace, files_df)
    daily_files = [
        (source, name, content)
        for source, name, content, _ in collect_sorted_rows(files_df)
        if name == f"{source}_{name[-12:-4]}.csv" and name[-12:-4].isdigit()
    ]
    assert archive_df.count() < len(daily_files)
    assert collect_sorted_rows(store.restore_files(workspace)) == daily_files
