"""Test file sizing and key-based file pruning in indexed tables."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from spreadloom.sources.indexed import FILE_BYTES_SETTING, WHOLE_FILES_SETTING
from tests.helpers import get_data_files, collect_sorted_rows, settings, table

FILE_BYTES = 40_000


@pytest.fixture(autouse=True)
def small_files(spark):
    with settings(spark, {FILE_BYTES_SETTING: str(FILE_BYTES)}):
        yield


def panels(spark, count, seed=0):
    """Generate `count` panels of 100 rows each, not sorted by panel_id."""
    df = spark.range(100 * count).select((col("id") % count).alias("panel_id"), "id")
    return df.withColumn("value", xxhash64("id", lit(seed)) / 7)


def keys(spark, *panel_ids):
    return table(spark, "panel_id bigint", [(panel_id,) for panel_id in panel_ids])


def count_scanned_rows(df):
    """Execute the plan and sum the rows output by its scans. Requires AQE to be disabled."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_file_size_stays_bounded_as_table_grows_tenfold(spark, workspace, file_format):
    indexed_table = workspace.indexed("t", file_format=file_format)
    file_counts = []
    for count in (120, 1200):
        indexed_table.overwrite(panels(spark, count))
        entries = collect_sorted_rows(
            indexed_table.manifest(), "panel_id", "n_rows", "file"
        )
        assert [entry[:2] for entry in entries] == [(n, 100) for n in range(count)]
        sizes = [
            Path(indexed_table.path, file).stat().st_size
            for file in {entry[2] for entry in entries}
        ]
        assert FILE_BYTES / 4 < max(sizes) < 1.25 * FILE_BYTES
        file_counts.append(len(sizes))
    assert max(sizes) > 0.75 * FILE_BYTES and file_counts[1] > 3 * file_counts[0]


def test_read_keys_prunes_files_after_updates_and_compaction(
    spark, workspace, monkeypatch
):
    indexed_table = workspace.indexed("t", order=["id"])
    updates_df = panels(spark, 60, seed=1)
    indexed_table.overwrite(panels(spark, 60))
    indexed_table.replace(updates_df.filter("panel_id IN (1, 2)"), keys(spark, 3))
    indexed_table.replace(updates_df.filter("panel_id = 4"), keys(spark, 2))
    monkeypatch.setattr("spreadloom.sources.saved.COMPACT_AFTER", 2)
    expected = collect_sorted_rows(
        panels(spark, 60)
        .filter("panel_id = 0")
        .union(updates_df.filter("panel_id = 1"))
    )
    for n_commits in (3, 2):
        actual = indexed_table.read_keys(keys(spark, 0, 1, 1, 2, 3, None))
        assert len(indexed_table.log.current().commits) == n_commits
        assert (
            collect_sorted_rows(actual) == expected and len(get_data_files(actual)) == 2
        )
        assert indexed_table.read().count() == 5800
        indexed_table.compact()
    assert indexed_table.read_keys(keys(spark, 3, 999)).collect() == []


def test_key_lookup_scans_no_more_rows_as_table_grows_tenfold(spark, workspace):
    indexed_table = workspace.indexed("t")
    scanned_counts = []
    small_page_conf = {
        "parquet.page.row.count.limit": "100",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, small_page_conf):
        for count in (4000, 40_000):
            indexed_table.overwrite(
                spark.range(count).selectExpr("id AS panel_id", "-id AS value")
            )
            actual = indexed_table.read_keys(keys(spark, 1234))
            scanned_counts.append(count_scanned_rows(actual))
            assert collect_sorted_rows(actual) == [(1234, -1234)]
    assert scanned_counts[1] <= scanned_counts[0] <= 500


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_read_keys_matches_full_scan_for_small_and_large_key_sets(
    spark, workspace, file_format
):
    indexed_table = workspace.indexed("t", file_format=file_format)
    indexed_table.overwrite(panels(spark, 90))
    indexed_table.append(panels(spark, 90, seed=1).filter("panel_id % 2 = 0"))
    indexed_table.replace(
        panels(spark, 90, seed=2).filter("panel_id % 3 = 0"), keys(spark, 4, 5, 7)
    )
    indexed_table.append(panels(spark, 90, seed=3).filter("panel_id % 5 = 0"))
    all_rows = collect_sorted_rows(indexed_table.read())
    for count in (0, 12, 80):
        actual = indexed_table.read_keys(keys(spark, None, *range(count)))
        assert collect_sorted_rows(actual) == [
            row for row in all_rows if row[0] < count
        ]


def test_copy_on_write_leaves_no_stale_rows_in_active_files(spark, workspace):
    indexed_table = workspace.indexed("t")
    indexed_table.overwrite(panels(spark, 60))
    with settings(spark, {WHOLE_FILES_SETTING: "true"}):
        written_df = indexed_table.replace(
            panels(spark, 60, seed=1).filter("panel_id = 1"), keys(spark, 2)
        )
    assert collect_sorted_rows(written_df.select("panel_id").distinct()) == [(1,)]
    entries = collect_sorted_rows(indexed_table.manifest(), "file", "version")
    raw_df = spark.read.parquet(
        *{f"{indexed_table.path}/{file}" for file, _ in entries}
    )
    assert (
        collect_sorted_rows(raw_df) == collect_sorted_rows(indexed_table.read())
        and len(entries) == 59
    )
    assert 1 < sum(version == 2 for _, version in entries) <= 30


def test_empty_table_returns_no_rows(spark, workspace):
    indexed_table = workspace.indexed("t", file_format="csv")
    indexed_table.overwrite(panels(spark, 1).limit(0))
    assert (
        indexed_table.read().collect()
        == indexed_table.read_keys(keys(spark, 0)).collect()
        == []
    )
