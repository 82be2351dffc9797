"""End-to-end CLI tests, from an empty directory to a report. All series values are synthetic."""

from unittest import mock

import pytest

from spreadloom.cli import WORKSPACE_CONF_KEY, main
from spreadloom.errors import MissingDataError
from spreadloom.sources.service import URL_SETTING
from spreadloom.sources.us_catalog import US_SOURCES, US_URL
from tests.helpers import make_catalog, make_csv_text, collect_sorted_rows, settings


@pytest.fixture
def run(spark, capsys):
    def run(*argv, status=0):
        assert main([str(argument) for argument in argv]) == status
        return "".join(capsys.readouterr())

    return run


def test_refresh_downloads_builds_and_reports_using_only_spark_conf(
    run, spark, tmp_path
):
    csv_by_series = {
        "IG_OAS": make_csv_text(0.8, 0.9),
        "AAA_OAS": make_csv_text(0.4),
        "USREC": make_csv_text(1, 0),
    }
    for series, content in csv_by_series.items():
        (tmp_path / US_SOURCES[series]).write_text(content)
    workspace = tmp_path / "workspace"
    url = f"{tmp_path.as_uri()}/{{source_id}}"
    with settings(spark, {WORKSPACE_CONF_KEY: str(workspace), URL_SETTING: url}):
        assert "Failed downloads: 8" in run("refresh")
    assert (workspace / "current.json").exists()
    output = run("show", workspace)
    assert (
        "as of 2024-01-02: AAA: 40.00" in output
        and "Recessions in the last 5Y: 1" in output
    )
    assert "Fetched 1 sources" in run(
        "fetch", workspace, "--url", url, "--series", "USREC, NOPE"
    )


def test_only_builtin_catalog_has_default_url(run, spark, tmp_path):
    make_catalog(spark, (1, "A", "IG_OAS")).write.parquet(f"{tmp_path}/catalog")
    assert URL_SETTING in run(
        "refresh", tmp_path, "--catalog", tmp_path / "catalog", status=1
    )
    with mock.patch(
        "spreadloom.cli.live_service", side_effect=MissingDataError
    ) as mock_service:
        run("refresh", tmp_path, status=1)
    mock_service.assert_called_once_with(US_URL, None)


def test_update_reports_fetch_counts_and_panel_freshness(run, tmp_path):
    (tmp_path / "DGS2").write_text(make_csv_text(1, 2, 3))
    output = run(
        "update",
        tmp_path / "workspace",
        1,
        "--url",
        f"{tmp_path.as_uri()}/{{source_id}}",
    )
    assert "|1|1|10|NULL|0|2024-01-03|3|" in output.replace(" ", "")


def test_builds_from_or_imports_existing_raw_directory(run, tmp_path):
    raw_dir = tmp_path / "raw"
    workspace = tmp_path / "workspace"
    (raw_dir / "DGS10").mkdir(parents=True)
    (raw_dir / "DGS10" / "DGS10_20240101.csv").write_text(make_csv_text(1, 2, 3))
    (raw_dir / "DGS10" / "DGS10_20240102.csv").write_text(make_csv_text(1, 2))
    assert "Saved 2 panel rows" in run("build", workspace, "--raw-folder", raw_dir)
    assert "Stored 2 files" in run("import-raw", workspace, raw_dir)
    assert "Saved 2 panel rows" in run("build", workspace)
    assert "panel_csv/00000001-full" in run("superseded", workspace)
    assert "Wrote 2 files" in run("export-raw", workspace, tmp_path / "copy")
    assert (
        tmp_path / "copy" / "DGS10" / "DGS10_20240102.csv"
    ).read_text() == make_csv_text(1, 2)


def test_fetches_full_catalog_from_configured_url(run, spark, tmp_path):
    (tmp_path / "A").write_text("four")
    catalog_df = make_catalog(
        spark, (1, "A", "IG_OAS"), (2, "A", "IG_OAS"), (2, "B", "HY_OAS")
    )
    catalog_df.write.parquet(f"{tmp_path}/series_catalog.parquet")
    with settings(spark, {URL_SETTING: f"{tmp_path.as_uri()}/{{source_id}}"}):
        run("query", "fetch_live_sources", tmp_path, "--output", tmp_path / "out")
    outcomes = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out"), "source_id", "status", "n_bytes"
    )
    assert outcomes == [("A", "ok", 4), ("B", "failed", None)]


def test_missing_data_prints_error_message_instead_of_traceback(run, tmp_path):
    assert "nothing has been saved" in run("report", tmp_path, status=1)


def test_lists_and_runs_queries_by_name(run, spark, odd_dir, tmp_path):
    assert "latest_snapshot" in run("queries")
    run("query", "latest_snapshot", odd_dir, "--output", tmp_path / "out")
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()
