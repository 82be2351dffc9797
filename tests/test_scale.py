"""Tests for the physical plan properties that determine how queries scale on a cluster."""

import re
import threading
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, spark_partition_id, struct

from spreadloom.operators.components import find_connected_components
from spreadloom.operators.joins import BROADCAST_SETTING, lookup_join, salted_join
from spreadloom.plans.listing import all_queries
from spreadloom.shared import materialize_and_release
from tests.helpers import get_plan_text, settings

PER_PANEL_QUERIES = [
    "align_panel",
    "business_day_panel",
    "calendar_gaps",
    "calendar_zscore",
    "current_percentile",
    "curve_inversions",
    "extended_summary_bps",
    "ladder_breach_episodes",
    "ladder_check",
    "max_widening",
    "mean_reversion_fit",
    "monthly_bars",
    "recession_spread_stats",
    "rolling_correlation",
    "rolling_year_range",
    "rolling_zscore",
    "stale_series",
    "window_recession_spans",
    "zscore_episodes",
]
QUERIES_WITH_JOINS = [
    "approx_market_percentile",
    "asof_lookup",
    "fetch_failure_streaks",
    "point_in_time_summary",
    "series_presence",
    "snapshot_revisions",
    "stress_breadth",
]


@pytest.fixture(scope="module")
def plan_of(spark, odd_dir):
    """Yield a function that explains a query and its checkpoints with auto-broadcast disabled."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain(name):
        checkpoint_plans = []

        def record_checkpoint(df):
            if threading.current_thread() is threading.main_thread():
                checkpoint_plans.append(get_plan_text(df))
            return original_checkpoint(df)

        with mock.patch.object(dataframe_cls, "checkpoint", record_checkpoint):
            final_plan = get_plan_text(all_queries()[name](spark, odd_dir))
        return "".join([*checkpoint_plans, final_plan])

    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with settings(spark, large_table_conf):
        yield explain


def assert_partial_aggregation_before_shuffle(plan):
    for scan in re.finditer(r"FileScan .*observations\.parquet", plan):
        assert "HashAggregate" in plan[: scan.start()].rsplit("Exchange", 1)[1]


@pytest.mark.parametrize("name", PER_PANEL_QUERIES)
def test_per_panel_queries_use_one_scan_two_shuffles_and_no_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert not re.search("Join|SinglePartition|Python|Pandas|Arrow", plan)
    assert_partial_aggregation_before_shuffle(plan)


@pytest.mark.parametrize("name", QUERIES_WITH_JOINS)
def test_joins_are_equi_joins_without_forced_broadcast(plan_of, name):
    plan = plan_of(name)
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python|Pandas|Arrow", plan
    )
    assert_partial_aggregation_before_shuffle(plan)


def test_series_filter_is_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(series,USREC\)", plan_of("regime_spans")
    )


def test_value_column_is_pruned_when_only_counting_keys(plan_of):
    assert "value" not in plan_of("approx_store_coverage").split("ReadSchema")[1]


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("top_wideners"))


def test_file_is_split_into_lines_only_once(plan_of):
    assert plan_of("series_presence").count("array_remove(split(") == 1


def test_market_percentiles_scan_observations_once(plan_of):
    assert plan_of("approx_market_percentile").count("observations.parquet") == 1


def test_snapshot_is_aggregated_before_salted_join(plan_of):
    final_plan = plan_of("point_in_time_summary").split("== Physical Plan ==")[-1]
    assert "partial_max_by" in re.split(r"Join .*_salt", final_plan)[1]


def test_lookup_join_broadcasts_only_below_byte_threshold(spark):
    left_df = spark.range(10)
    with settings(
        spark, {BROADCAST_SETTING: "1000", "spark.sql.autoBroadcastJoinThreshold": "1"}
    ):
        for length, is_small in [(10, True), (200, False)]:
            lookup_df = left_df.withColumn("answer", array(struct(lit("x" * length))))
            assert (
                "_salt"
                not in get_plan_text(lookup_join(left_df, lookup_df, ["id"], "id"))
            ) == is_small


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(9000).withColumn("key", expr("if(id % 3 = 0, 0, id)"))
    lookup_df = spark.range(5000).toDF("key").withColumn("answer", col("key") * 2)
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_coalesce_conf):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", "left")
        partition_sizes = joined_df.groupBy(spark_partition_id()).count()
        assert partition_sizes.agg(F.max("count")).first()[0] < 900
        assert sorted(joined_df.collect()) == sorted(
            skewed_df.join(lookup_df, "key", "left").collect()
        )


def test_materialize_and_release_drops_shuffle_files_but_keeps_result(spark):
    call_count = spark.sparkContext.accumulator(0)

    def count_calls(batches):
        call_count.add(1)
        yield from batches

    shuffled_df = (
        spark.range(50, numPartitions=1)
        .mapInArrow(count_calls, "id long")
        .repartition(3, "id")
    )
    assert materialize_and_release(shuffled_df).count() == 50 and call_count.value == 1
    assert len(shuffled_df.collect()) == 50 and call_count.value > 1


def test_size_estimates_do_not_compound_across_iterations(spark):
    roots_df = find_connected_components(
        spark.range(1, 9).selectExpr("id AS node", "id - 1 AS parent")
    )
    assert sorted(roots_df.collect()) == [(node, 0) for node in range(1, 9)]
    assert (
        roots_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 20
    )
