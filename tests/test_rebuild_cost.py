"""Performance tests for panel rebuilds, which every refresh runs over a panel's full history."""

import re

import pytest

from spreadloom.jobs import panels
from spreadloom.operators import catalog, panel
from tests import helpers
from tests.helpers import nth_day, get_plan_text, collect_sorted_rows, settings

JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture(scope="module")
def entries(spark):
    """Return entries for two panels sharing a source with a gap, plus a source with no file."""
    catalog_df = helpers.make_catalog(
        spark, (1, "X", "IG_OAS"), (1, "Y", "DGS2"), (2, "X", "HY_OAS")
    )
    files_df = helpers.make_raw_files(
        spark, ("X", "latest.csv", helpers.make_csv_text(1, ".", 3))
    )
    return catalog.resolve_entries(catalog_df, files_df)


def build_panel_for_write(workspace, entries):
    complete_df = panel.build_complete_panel(catalog.align_entries(entries))
    return panels.get_panel_table(workspace)._in_slots(complete_df)


def test_entries_store_series_as_flat_arrays(entries):
    complex_types = [dtype for _, dtype in entries.dtypes if "<" in dtype]
    assert complex_types == ["array<date>", "array<double>"]
    points = [(nth_day(1), 1.0), (nth_day(2), None), (nth_day(3), 3.0)]
    assert collect_sorted_rows(
        catalog.explode_entries(entries), "panel_id", "series", "obs_date", "value"
    ) == [
        (*series, *point)
        for series in [(1, "IG_OAS"), (2, "HY_OAS")]
        for point in points
    ]


def test_rebuild_codegen_stays_under_jit_method_size_limit(
    spark, workspace, entries, capsys
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        build_panel_for_write(workspace, entries).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


def test_writing_complete_panels_adds_only_one_sort(workspace, entries):
    complete_df = panel.build_complete_panel(catalog.align_entries(entries))
    n_sorts = get_plan_text(build_panel_for_write(workspace, entries)).count("Sort [")
    assert n_sorts == get_plan_text(complete_df).count("Sort [") + 1


def test_rebuild_stays_parallel_when_shuffle_is_small(spark):
    catalog_df = helpers.make_catalog(
        spark, *[(panel_id, "X", "IG_OAS") for panel_id in range(60)]
    )
    files_df = helpers.make_raw_files(
        spark, ("X", "latest.csv", helpers.make_csv_text(*[1] * 1000))
    )
    aligned_df = catalog.align_entries(catalog.resolve_entries(catalog_df, files_df))
    assert aligned_df.rdd.getNumPartitions() == min(
        2, spark.sparkContext.defaultParallelism
    )
    assert aligned_df.count() == 60_000
