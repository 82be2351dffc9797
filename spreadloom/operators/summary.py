"""Summary table of current values with their one-year highs and lows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from spreadloom.functions.numbers import to_basis_points
from spreadloom.functions.panel import PANEL_KEYS, has, stack_rows
from spreadloom.operators.selection import filter_trailing_window
from spreadloom.series import RATING_BUCKETS, get_legend_label, get_unit_factor

# Summary metrics and their labels, in display order.
HEADLINE_LABELS = {
    "HY_OAS": "HY OAS",
    "IG_OAS": "IG OAS",
    "HY_IG_SPREAD": "HY – IG",
    "BAA_10Y_SPREAD": "Baa – 10y",
    "TWOS_TENS": "2s10s",
}
EXTENDED_LABELS = HEADLINE_LABELS | {
    name: get_legend_label(name) for name in RATING_BUCKETS
}

STAT_COLUMNS = ("current_value", "high_1y", "low_1y")


def compute_year_stats(
    last_year: DataFrame, labels: Mapping[str, str], keys: Sequence[str] = PANEL_KEYS
) -> DataFrame:
    """Compute the unrounded latest value and one-year high and low per panel and metric."""
    aggregates = []
    for metric in labels:
        aggregates += [
            expr(f"max_by({metric.lower()}, obs_date) AS {metric}_current_value"),
            expr(f"max({metric.lower()}) AS {metric}_high_1y"),
            expr(f"min({metric.lower()}) AS {metric}_low_1y"),
        ]
    grouped = last_year.groupBy(*keys, "as_of_date", "series_mask")
    stacked_metrics = stack_rows(
        {"metric": label, "ord": position, "is_present": has(metric)}
        | {stat: col(f"{metric}_{stat}") for stat in STAT_COLUMNS}
        for position, (metric, label) in enumerate(labels.items(), start=1)
    )
    stats_df = grouped.agg(*aggregates).select(*keys, "as_of_date", stacked_metrics)
    return stats_df.filter("is_present").drop("is_present")


def summarize(
    panel: DataFrame, labels: Mapping[str, str] = HEADLINE_LABELS, unit: str = "Percent"
) -> DataFrame:
    """Build the published summary, rounded to whole basis points in either unit.

    Metrics absent from a panel are omitted. Metrics that are present but all null get a row of nulls.
    """
    return summarize_year(filter_trailing_window(panel, "1Y"), labels, unit)


def summarize_year(
    last_year: DataFrame,
    labels: Mapping[str, str] = HEADLINE_LABELS,
    unit: str = "Percent",
) -> DataFrame:
    """Build the summary from rows already filtered to the year ending at their ``as_of_date``."""
    bps_per_unit = 100.0 / get_unit_factor(unit)
    rounded_cols = [
        (to_basis_points(col(stat)) / bps_per_unit).alias(stat) for stat in STAT_COLUMNS
    ]
    return compute_year_stats(last_year, labels).select(
        "panel_id", "metric", "ord", *rounded_cols
    )
