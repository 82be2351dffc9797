"""Tests for atomic writes to saved tables."""

from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from spreadloom.errors import ConcurrentWriteError, MissingDataError
from spreadloom.shared import create_scratch_dir, get_shared_root
from spreadloom.sources.saved import COMPACT_AFTER, find_compaction_start
from spreadloom.sources.workspace import Workspace
from tests.helpers import collect_sorted_rows, table


@pytest.fixture
def pairs(spark):
    return lambda *rows: table(spark, "key int, text string", rows)


def test_reading_missing_table_raises(workspace):
    with pytest.raises(MissingDataError):
        workspace.table("nothing").read()
    with pytest.raises(MissingDataError):
        workspace.indexed("nothing", file_format="csv").read()


def test_replace_affects_only_given_keys(workspace, pairs):
    saved_table = workspace.table("t", ["key"])
    saved_table.overwrite(pairs((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    original_df = saved_table.read()
    saved_table.replace(
        pairs((1, "new"), (4, "e")), cleared=pairs((2, None), (1, None))
    )
    saved_table.append(pairs((1, "more")))
    reopened_table = Workspace(workspace.spark, workspace.folder).table("t", ["key"])
    assert collect_sorted_rows(reopened_table.read()) == [
        (1, "more"),
        (1, "new"),
        (3, "d"),
        (4, "e"),
    ]
    assert original_df.count() == 4


def test_reading_table_with_replaced_rows_requires_keys(workspace, pairs):
    workspace.table("t", ["key"]).overwrite(pairs((1, "a")))
    workspace.table("t", ["key"]).replace(pairs((1, "b")))
    with pytest.raises(ValueError, match="keys"):
        workspace.table("t").read()


def test_failed_write_is_not_visible_to_readers(workspace, pairs):
    saved_table = workspace.table("t", ["key"])
    saved_table.overwrite(pairs((1, "a")))
    failing_col = when(col("key") == 9, raise_error("disk full")).otherwise("b")
    with pytest.raises(PySparkException, match="disk full"):
        saved_table.overwrite(
            pairs((1, None), (9, None)).repartition(2).withColumn("text", failing_col)
        )
    assert collect_sorted_rows(saved_table.read()) == [(1, "a")]
    saved_table.replace(pairs((2, "c")))
    assert collect_sorted_rows(saved_table.read()) == [(1, "a"), (2, "c")]


def test_uncommitted_files_are_not_visible_to_readers(workspace, pairs):
    saved_table = workspace.table("t")
    saved_table.overwrite(pairs((1, "a")))
    with mock.patch.object(
        saved_table.log, "record", side_effect=OSError
    ), pytest.raises(OSError):
        saved_table.overwrite(pairs((1, "b")))
    assert (
        collect_sorted_rows(saved_table.read()) == [(1, "a")]
        and workspace.superseded() == []
    )
    saved_table.append(pairs((2, "c")))
    assert (
        collect_sorted_rows(saved_table.read()) == [(1, "a"), (2, "c")]
        and len(workspace.superseded()) == 1
    )


def test_slower_concurrent_writer_fails_without_changing_table(workspace, pairs):
    slow_writer = workspace.table("t")
    fast_writer = workspace.table("t")
    concurrent_write = mock.patch.object(
        slow_writer, "_write", lambda *_: fast_writer.overwrite(pairs((1, "fast")))
    )
    with concurrent_write, pytest.raises(ConcurrentWriteError):
        slow_writer.overwrite(pairs((1, "slow")))
    assert collect_sorted_rows(slow_writer.read()) == [(1, "fast")]


def test_compaction_skips_large_commit_and_preserves_deletes(
    workspace, pairs, monkeypatch
):
    monkeypatch.setattr("spreadloom.sources.saved.COMPACT_AFTER", 2)
    saved_table = workspace.table("t", ["key"])
    saved_table.overwrite(pairs(*[(n, str(n)) for n in range(20_000)]))
    saved_table.renew(pairs((1, "new")), pairs((0, None)))
    saved_table.renew(pairs((2, "new")), pairs((1, None)))
    assert [commit.number for commit in saved_table.log.current().commits] == [1, 4]
    assert collect_sorted_rows(saved_table.read().filter("key < 4")) == [
        (2, "new"),
        (3, "3"),
    ]
    assert collect_sorted_rows(saved_table.changes_since(1).keys) == [(0,), (1,), (2,)]
    assert collect_sorted_rows(saved_table.read(version=2).filter("key < 3")) == [
        (1, "new"),
        (2, "2"),
    ]


def test_compaction_write_amplification_is_bounded():
    commit_sizes, rows_rewritten = [], 0
    for _ in range(10_000):
        commit_sizes.append(1)
        if len(commit_sizes) > COMPACT_AFTER:
            start = find_compaction_start(commit_sizes)
            commit_sizes[start:] = [sum(commit_sizes[start:])]
            rows_rewritten += commit_sizes[-1]
    assert len(commit_sizes) <= COMPACT_AFTER and rows_rewritten < 8 * 10_000


def test_compaction_preserves_rows_and_supersedes_old_commits(
    workspace, pairs, monkeypatch
):
    monkeypatch.setattr("spreadloom.sources.saved.COMPACT_AFTER", 3)
    saved_table = workspace.table("group/t", ["key"])
    for i in range(4):
        saved_table.replace(pairs((i % 2, str(i))))
        saved_table.compact()
    assert collect_sorted_rows(saved_table.read()) == [(0, "2"), (1, "3")]
    assert len(saved_table.log.current().commits) == 1
    assert len(workspace.superseded()) == 4


def test_scratch_dir_is_under_shared_root(spark):
    assert create_scratch_dir(spark, "test").startswith(get_shared_root(spark))
