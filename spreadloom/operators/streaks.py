"""Consecutive download failures per source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    hour,
    lit,
    max_by,
    unix_date,
    when,
)

from spreadloom.functions.panel import cumulative_window, stack_rows
from spreadloom.operators.downloads import to_attempts, fetch_day


def compute_failure_streaks(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the longest streak, current streak and panel count for each source with failures.

    A shared source can be fetched by any number of runs, so sorting all of its responses in one
    partition risks skew. Streaks are pre-aggregated to one row per minute, then merged across
    minutes. Each streak is keyed by the number of successes before it.
    """
    cumulative_successes = F.sum("n_ok").over(
        cumulative_window(["source_id"], "minute")
    )
    boundary_streaks = stack_rows(
        [
            {"streak": col("so_far") - col("n_ok"), "length": col("leading")},
            {"streak": col("so_far"), "length": col("trailing")},
        ]
    )
    source_window = Window.partitionBy("source_id")
    totals = {
        "n_attempts": F.sum(col("n_ok") + col("n_failed")).over(source_window),
        "n_failed": F.sum("n_failed").over(source_window),
        "longest_inside": F.max("longest_inside").over(source_window),
        "last_success": F.max("last_success").over(source_window),
    }
    streaks = (
        _aggregate_by_minute(responses)
        .withColumn("so_far", cumulative_successes)
        .withColumns(totals)
        .filter(col("n_failed") > 0)
        .select("source_id", *totals, boundary_streaks)
        .groupBy("source_id", *totals, "streak")
        .agg(F.sum("length").alias("length"))
        .groupBy("source_id", *totals)
        .agg(
            F.max("length").alias("longest"),
            max_by("length", "streak").alias("current_streak"),
        )
    )
    panel_counts = catalog.groupBy("source_id").agg(
        count_distinct("panel_id").alias("n_panels")
    )
    return streaks.join(panel_counts, "source_id", "left").select(
        "source_id",
        "n_attempts",
        "n_failed",
        greatest("longest", "longest_inside").alias("longest_streak"),
        "current_streak",
        "last_success",
        coalesce("n_panels", lit(0)).alias("n_panels"),
    )


def _aggregate_by_minute(responses: DataFrame) -> DataFrame:
    """Compute attempt counts and the leading, trailing and longest streaks per source and minute."""
    fetched_at = col("fetched_at")
    is_ok = col("is_ok")
    minute = (
        unix_date(fetch_day()).cast("long") * 24 + hour(fetched_at)
    ) * 60 + F.minute(fetched_at)
    minute_window = Window.partitionBy("source_id", "minute").orderBy(
        "fetched_at", "response_id"
    )
    streak, length = col("streak"), col("length")
    return (
        to_attempts(responses)
        .select("source_id", "fetched_at", "response_id", "is_ok")
        .distinct()
        .withColumn("minute", minute)
        .withColumn("streak", count_if(is_ok).over(minute_window))
        .groupBy("source_id", "minute", "streak")
        .agg(
            count_if(~is_ok).alias("length"),
            F.max(when(is_ok, fetch_day())).alias("day"),
        )
        .groupBy("source_id", "minute")
        .agg(
            F.max(streak).alias("n_ok"),
            F.sum(length).alias("n_failed"),
            F.sum(when(streak == 0, length).otherwise(0)).alias("leading"),
            max_by(when(streak > 0, length).otherwise(0), streak).alias("trailing"),
            F.max(length).alias("longest_inside"),
            F.max("day").alias("last_success"),
        )
    )
