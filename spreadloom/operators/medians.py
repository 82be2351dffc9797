"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, log1p, signum

from spreadloom.functions.panel import full_partition_window, cumulative_window

# Log-scale bins keep the bin count bounded regardless of the value range.
_BINS_PER_LOG_UNIT = 4096


def compute_exact_medians(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ``n_values`` and exact ``median_value`` from a ``count`` per ``value``.

    Spark's built-in ``median`` collects a whole group in one task. This instead uses a fine-grained
    histogram to locate the one or two bins that contain the median, and sorts only their values.
    """
    value, count = col("value"), col("count")
    bin_index = floor(signum(value) * log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    binned = value_counts.withColumn("bin", bin_index)
    count_before = col("before")
    total = col("total")
    contains_median = (2 * count_before <= total) & (
        total <= 2 * (count_before + count)
    )
    median_bins = (
        binned.groupBy(*keys, "bin")
        .agg(F.sum(count).alias("count"))
        .withColumn("before", F.sum(count).over(cumulative_window(keys, "bin")) - count)
        .withColumn("total", F.sum(count).over(full_partition_window(keys, "bin")))
        .filter(contains_median)
        .drop("count")
    )
    return (
        binned.join(median_bins, [*keys, "bin"])
        .withColumn(
            "before",
            count_before
            + F.sum(count).over(cumulative_window([*keys, "bin"], "value"))
            - count,
        )
        .filter(contains_median)
        .groupBy(*keys)
        .agg(F.max(total).alias("n_values"), avg(value).alias("median_value"))
    )
