"""Tests that task and shuffle sizes stay bounded as tables grow, without changing results."""

import os
import tracemalloc
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from spreadloom import sizing
from spreadloom.jobs import editions, panels
from spreadloom.jobs.corrections import CorrectedValues
from spreadloom.jobs.store import SnapshotStore
from spreadloom.operators import catalog, charts, metrics, panel, recursive, revisions
from spreadloom.operators.joins import BROADCAST_SETTING
from spreadloom.plans.common import read_observations
from tests import helpers
from tests.helpers import (
    nth_day,
    get_plan_text,
    collect_sorted_rows,
    settings,
    make_snapshot_rows,
    table,
)
from tests.statements import QUERIES, REFERENCE_SQL


def test_percentiles_avoid_median_and_percentile_aggregates(spark):
    values = {
        nth_day(-800): 9.0,
        nth_day(1): 4.0,
        nth_day(2): 1.0,
        nth_day(3): None,
        nth_day(4): 2.0,
    }
    observations_df = helpers.make_observations(spark, IG_OAS=values, HY_OAS=[None])
    percentiles_df = metrics.compute_current_percentiles(
        panel.build_filled_panel(observations_df)
    )
    assert "median(" not in get_plan_text(
        percentiles_df
    ) and "percentile(" not in get_plan_text(percentiles_df)
    multi_year_rows = [
        (1, "IG_OAS", label, 2.0, 5, 0.6, 2.0) for label in ("20Y", "3Y", "5Y")
    ]
    assert collect_sorted_rows(percentiles_df) == [
        (1, "IG_OAS", "1Y", 2.0, 4, 0.75, 1.5),
        *multi_year_rows,
    ]


def settings_for_task_waves(spark, n_bytes, tasks_per_core):
    """Return a settings context that splits ``n_bytes`` into ``tasks_per_core`` tasks per core."""
    task_count = tasks_per_core * spark.sparkContext.defaultParallelism
    return settings(
        spark, {"spark.spreadloom.taskBytes": str(n_bytes // task_count + 1)}
    )


@pytest.fixture
def n_tasks(spark, odd_dir):
    """Treat the edge-case observations as a large table and yield the expected task count."""
    with settings_for_task_waves(
        spark, os.path.getsize(f"{odd_dir}/observations.parquet"), 2
    ):
        yield 2 * spark.sparkContext.defaultParallelism


@pytest.mark.parametrize(
    "name",
    [
        "widening_at_risk",
        "calendar_gaps",
        "align_panel",
        "asof_lookup",
        "business_day_panel",
        "monthly_bars",
        "forward_fill",
        "trailing_windows",
        "current_summary_extended",
    ],
)
def test_ordered_query_partition_count_scales_with_input_size(
    spark, odd_dir, n_tasks, name
):
    assert f", {n_tasks}), REPARTITION_BY_NUM" in get_plan_text(
        QUERIES[name](spark, odd_dir)
    )


def test_panel_write_reuses_build_partitioning(spark, workspace, odd_dir, n_tasks):
    aligned_df = panel.align_series(read_observations(spark, odd_dir), ["IG_OAS"])
    partitioned_df = workspace.indexed("panel", order=["obs_date"])._in_slots(
        aligned_df
    )
    assert get_plan_text(partitioned_df).count("Exchange") == 2
    assert partitioned_df.rdd.getNumPartitions() == n_tasks


def test_series_udf_runs_on_bounded_partitions(spark, odd_dir, n_tasks):
    volatility_df = QUERIES["ewma_volatility"](spark, odd_dir)
    assert volatility_df.rdd.getNumPartitions() == n_tasks
    with settings(spark, {"spark.spreadloom.taskBytes": str(1 << 40)}):
        expected = QUERIES["ewma_volatility"](spark, odd_dir).toArrow()
    helpers.assert_tables_equal(volatility_df.toArrow(), expected)


def test_build_partition_count_accounts_for_shared_source_fan_out(spark):
    files_df = helpers.make_raw_files(
        spark, ("X", "latest.csv", helpers.make_csv_text(*range(100)))
    )
    catalog_df = helpers.make_catalog(
        spark, *[(panel_id, "X", "IG_OAS") for panel_id in range(50)]
    )
    with settings_for_task_waves(spark, 50 * 100 * 6, 2):
        aligned_df = catalog.align_entries(
            catalog.resolve_entries(catalog_df, files_df)
        )
    assert get_plan_text(aligned_df).count("Exchange") == 1
    assert (
        aligned_df.rdd.getNumPartitions() == 2 * spark.sparkContext.defaultParallelism
    )
    assert collect_sorted_rows(aligned_df.agg(F.count("*"), F.sum("ig_oas"))) == [
        (5000, 50 * 4950.0)
    ]


def test_values_outside_updated_ranges_are_read_without_shuffle(spark, workspace):
    corrected_values = CorrectedValues(workspace)
    timestamp = helpers.timestamp_at_hour(0)
    corrected_values.reset(
        helpers.make_observations(
            spark, IG_OAS={nth_day(-400): 1.0, nth_day(1): 2.0, nth_day(2): 3.0}
        )
    )
    updates = [
        (n, 1, "IG_OAS", nth_day(n), 7.0, n == 2, timestamp, timestamp)
        for n in (1, 2, 300)
    ]
    corrected_values.apply(table(spark, "series_updates", updates))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        _, anti_join_plan = get_plan_text(corrected_values.read()).split("LeftAnti")
        assert "Exchange" not in anti_join_plan.split("FileScan")[0]
        assert collect_sorted_rows(
            corrected_values.read(), "obs_date", "value", "action"
        ) == [
            (nth_day(-400), 1.0, "kept"),
            (nth_day(1), 7.0, "updated"),
            (nth_day(300), 7.0, "inserted"),
        ]


@pytest.mark.parametrize(("limit", "n_compared"), [("1000", 2), ("0", 4)])
def test_unit_change_detection_does_not_shuffle_single_snapshot_series(
    spark, limit, n_compared
):
    rows = make_snapshot_rows("IG_OAS", [1.0], fetched=nth_day(5)) + make_snapshot_rows(
        "IG_OAS", [100.0]
    )
    rows += make_snapshot_rows("HY_OAS", [3.0]) + make_snapshot_rows(
        "IG_OAS", [1.0], panel_id=2
    )
    patcher = mock.patch.object(revisions, "fetched_rows", wraps=revisions.fetched_rows)
    with settings(spark, {BROADCAST_SETTING: limit}), patcher as pivot_spy:
        unit_changes_df = revisions.detect_unit_changes(
            table(spark, "observations", rows)
        )
    (compared_df,) = [
        call.args[0]
        for call in pivot_spy.call_args_list
        if call.args[0].sparkSession is spark
    ]
    assert compared_df.count() == n_compared
    assert collect_sorted_rows(unit_changes_df, "panel_id", "series", "direction") == [
        (1, "IG_OAS", "to_bps")
    ]


def test_large_table_is_read_in_small_splits_without_changing_session_config(
    spark, tmp_path
):
    path = tmp_path / "50% more" / "observations.parquet"
    path.parent.mkdir()
    rows = make_snapshot_rows("IG_OAS", [i / 7 for i in range(4000)])
    pq.write_table(
        helpers.make_arrow_table("observations", rows), path, row_group_size=50
    )
    cores = spark.sparkContext.defaultParallelism
    with settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        with settings_for_task_waves(spark, path.stat().st_size, 3):
            observations_df = read_observations(spark, str(path.parent))
        assert observations_df.rdd.getNumPartitions() >= 3 * cores
        assert spark.read.parquet(str(path)).rdd.getNumPartitions() <= cores + 1
        assert (
            observations_df.sparkSession is spark
            and collect_sorted_rows(observations_df) == rows
        )


def test_feed_reconciliation_deduplicates_snapshots_in_bounded_partitions(
    spark, odd_dir, n_tasks
):
    current_df = panel.get_current_observations(read_observations(spark, odd_dir))
    assert f", {n_tasks}), REPARTITION_BY_NUM" in get_plan_text(current_df)
    expected = helpers.run_duckdb_query(odd_dir, REFERENCE_SQL["reconcile_update_feed"])
    helpers.assert_tables_equal(
        QUERIES["reconcile_update_feed"](spark, odd_dir).toArrow(), expected
    )


def test_series_udf_returns_arrays_without_boxing_values(spark):
    n_values = 200_000

    def trace_memory(values):
        """Start tracing on the first batch; on the second, report the peak memory used to return the first."""
        if len(values) == n_values:
            tracemalloc.start()
            return values + 1, 0
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return values * float("nan"), peak_bytes

    series_df = spark.range(2, numPartitions=1)
    series_df = series_df.selectExpr(
        f"array_repeat(1D, if(id = 0, {n_values}, 1)) AS values"
    )
    result_col = recursive._apply_per_series(
        trace_memory, "numbers array<double>, peak bigint"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        (first,), (second,) = series_df.select(result_col).collect()
    assert (first.numbers, second.numbers) == ([2.0] * n_values, [None])
    assert 8 * n_values <= second.peak < 16 * n_values


@pytest.fixture
def six_tasks(spark):
    """Treat every stored table as large and size it to six tasks, in this session only."""

    def fake_task_count(session, n_bytes):
        return 6 if session is spark and n_bytes else None

    with mock.patch.object(sizing, "_task_count", fake_task_count):
        yield


def make_fifty_panel_inputs(spark):
    """Return a catalog of fifty panels sharing one source, and that source's three-value raw file."""
    catalog_df = helpers.make_catalog(
        spark, *[(panel_id, "X", "IG_OAS") for panel_id in range(50)]
    )
    return catalog_df, helpers.make_raw_files(
        spark, ("X", "latest.csv", helpers.make_csv_text(1, 2, 3))
    )


def assert_fifty_panels_in_six_files(df):
    assert len(helpers.get_data_files(df)) == 6
    expected = [
        (panel_id, nth_day(n), float(n)) for panel_id in range(50) for n in (1, 2, 3)
    ]
    assert collect_sorted_rows(df, *df.columns[:3]) == expected


def test_csv_export_partition_count_scales_with_saved_panel_size(
    spark, workspace, six_tasks
):
    panels.build_all_panels(workspace, *make_fifty_panel_inputs(spark))
    editions.publish_all(workspace)
    assert_fifty_panels_in_six_files(editions.read_export(workspace, "panel_csv"))


def test_build_csv_partition_count_scales_with_saved_panel_size(
    spark, workspace, six_tasks
):
    panels.build(workspace, *make_fifty_panel_inputs(spark))
    assert_fifty_panels_in_six_files(panels.load_panel_csv(workspace))


def test_stored_sources_are_joined_to_panels_in_bounded_partitions(
    spark, workspace, six_tasks
):
    catalog_df, files_df = make_fifty_panel_inputs(spark)
    SnapshotStore(workspace).put(files_df)
    with mock.patch.object(catalog, "spool", wraps=catalog.spool) as spool_spy:
        draft = panels.prepare_panel_draft(
            workspace, catalog_df, catalog_df.select("panel_id")
        )
    (joined_df,) = [
        call.args[0]
        for call in spool_spy.call_args_list
        if call.args[0].sparkSession is spark
    ]
    assert joined_df.rdd.getNumPartitions() == 6
    assert_fifty_panels_in_six_files(panels.rebuild_panels(workspace, draft))


@pytest.mark.parametrize(
    "name",
    [
        "align_panel",
        "business_day_panel",
        "monthly_bars",
        "forward_fill",
        "trailing_windows",
        "current_summary_extended",
    ],
)
def test_all_large_table_shuffles_use_size_based_partition_count(
    spark, odd_dir, six_tasks, name
):
    result_df = QUERIES[name](spark, odd_dir)
    plan = get_plan_text(result_df)
    assert plan.count("Exchange") == plan.count(", 6), REPARTITION_BY_NUM") == 2
    helpers.assert_tables_equal(
        result_df.toArrow(), helpers.run_duckdb_query(odd_dir, REFERENCE_SQL[name])
    )


def test_skewed_duplicates_in_large_table_are_deduplicated_across_partitions(
    spark, tmp_path
):
    rows = (
        make_snapshot_rows("IG_OAS", [9.0, 9.0, 9.0], fetched=nth_day(5))
        + make_snapshot_rows("IG_OAS", [1.0]) * 40_000
    )
    rows += make_snapshot_rows("HY_OAS", [3.0, 4.0]) + make_snapshot_rows(
        "IG_OAS", [5.0], panel_id=2
    )
    path = tmp_path / "observations.parquet"
    pq.write_table(
        helpers.make_arrow_table("observations", rows), path, row_group_size=500
    )
    small_split_settings = settings(spark, {"spark.sql.files.openCostInBytes": "1"})
    patcher = mock.patch.object(panel, "last_sightings", wraps=panel.last_sightings)
    with small_split_settings, settings_for_task_waves(
        spark, path.stat().st_size, 4
    ), patcher as dedup_spy:
        aligned_df = panel.align_series(
            read_observations(spark, str(tmp_path)), ["IG_OAS", "HY_OAS"]
        )
    dedup_input_df = next(
        call.args[0]
        for call in dedup_spy.call_args_list
        if call.args[0].sparkSession is spark
    )
    partition_counts_df = dedup_input_df.groupBy(spark_partition_id()).count()
    assert max(count for _, count in partition_counts_df.collect()) < len(rows) / 2
    assert collect_sorted_rows(
        aligned_df, "panel_id", "obs_date", "ig_oas", "hy_oas"
    ) == [
        (1, nth_day(1), 1.0, 3.0),
        (1, nth_day(2), None, 4.0),
        (2, nth_day(1), 5.0, None),
    ]


def test_asof_lookup_fills_requested_dates_in_bounded_partitions(
    spark, odd_dir, six_tasks
):
    result_df = QUERIES["asof_lookup"](spark, odd_dir)
    shuffle_plan = get_plan_text(result_df).split("Union")[0].rsplit("Exchange", 1)[1]
    assert ", 6), REPARTITION_BY_NUM" in shuffle_plan
    expected = helpers.run_duckdb_query(odd_dir, REFERENCE_SQL["asof_lookup"])
    helpers.assert_tables_equal(result_df.toArrow(), expected)


def test_snapshots_are_matched_to_feed_in_one_shuffle_with_bounded_partitions(
    spark, odd_dir, six_tasks
):
    result_df = QUERIES["reconcile_update_feed"](spark, odd_dir)
    post_union_plan = get_plan_text(result_df).split("Union")[0]
    assert (
        post_union_plan.count("Exchange")
        == post_union_plan.count(", 6), REPARTITION_BY_NUM")
        == 1
    )
    expected = helpers.run_duckdb_query(odd_dir, REFERENCE_SQL["reconcile_update_feed"])
    helpers.assert_tables_equal(result_df.toArrow(), expected)


def test_save_panel_writes_csv_in_bounded_partitions_for_any_input(
    spark, workspace, six_tasks
):
    rows = [
        row
        for panel_id in range(50)
        for row in make_snapshot_rows("IG_OAS", [1.0, 2.0, 3.0], panel_id)
    ]
    aligned_df = panel.align_series(table(spark, "observations", rows))
    panels.save_panel(workspace, panel.build_complete_panel(aligned_df))
    assert_fifty_panels_in_six_files(panels.load_panel_csv(workspace))


def test_shaded_spans_partition_count_scales_with_saved_points_size(
    spark, workspace, six_tasks
):
    base_schema = (
        "panel_id bigint, chart string, obs_date date, row_no int, next_date date"
    )
    rows = [
        (1, "main", nth_day(n), n, nth_day(n + 1), n in (2, 3)) for n in range(1, 6)
    ] * 2
    points_df = table(spark, f"{base_schema}, in_recession boolean", rows)
    spans_df = charts.find_shaded_spans(workspace.table("points").overwrite(points_df))
    plan = get_plan_text(spans_df)
    assert plan.count("Exchange") == plan.count(", 6), REPARTITION_BY_NUM") == 1
    assert collect_sorted_rows(spans_df) == [(1, "main", nth_day(2), nth_day(4), False)]
