"""Chart data: points, recession shading and summary statistics for each line."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, when

from spreadloom.functions.panel import (
    has,
    has_any_series,
    in_trailing_years,
    in_recession,
    stack_rows,
    series_col,
)
from spreadloom.operators.runs import runs
from spreadloom.series import (
    GRADES,
    RATING_BUCKETS,
    get_legend_label,
    get_range_years,
    get_unit_factor,
)
from spreadloom.sizing import spread, estimate_stored_bytes


@dataclass(frozen=True)
class Chart:
    """A chart drawn for each panel with any of ``series``; ``alongside`` lists context series."""

    name: str
    series: tuple[str, ...]
    range_label: str
    unit: str = "Percent"
    alongside: tuple[str, ...] = ()
    shade_recessions: bool = True


MAIN_CHART = Chart("main", GRADES, "5Y", "bps")
SPREAD_CHART = Chart("hy_ig_spread_20y", ("HY_IG_SPREAD",), "20Y")
LADDER_CHART = Chart("ladder", RATING_BUCKETS, "20Y", alongside=GRADES)
REPORT_CHARTS = (
    Chart("ig_hy_oas_5y", GRADES, "5Y"),
    Chart("ig_hy_oas_20y", GRADES, "20Y"),
    SPREAD_CHART,
    Chart("quality_ladder_20y", RATING_BUCKETS, "20Y"),
)

CHART_KEYS = ["panel_id", "chart"]


def build_chart_points(panel: DataFrame, charts: Sequence[Chart]) -> DataFrame:
    """Return one row per panel, chart, date in range and available series, keeping null values.

    ``panel`` must have the columns added by ``with_positions``, as saved panels do.
    """
    range_flags = {
        f"in_{c.range_label}": in_trailing_years(get_range_years(c.range_label))
        for c in charts
    }
    points = stack_rows(
        {
            "chart": chart.name,
            "series": name,
            "label": get_legend_label(name),
            "value": series_col(name) * get_unit_factor(chart.unit),
            "in_recession": in_recession() if chart.shade_recessions else False,
            "is_drawn": col(f"in_{chart.range_label}")
            & has(name)
            & has_any_series(chart.series),
        }
        for chart in charts
        for name in (*chart.series, *chart.alongside)
    )
    return (
        panel.withColumns(range_flags)
        .select("panel_id", "obs_date", "row_no", "next_date", points)
        .filter("is_drawn")
        .drop("is_drawn")
    )


def find_shaded_spans(
    points: DataFrame, keys: Sequence[str] = tuple(CHART_KEYS)
) -> DataFrame:
    """Merge consecutive recession points into intervals to shade."""
    shaded = points.filter("in_recession").select(
        *keys, "obs_date", "row_no", "next_date"
    )
    by_chart = spread(shaded.repartition(*keys), estimate_stored_bytes(points), *keys)
    return runs(by_chart.distinct(), keys).drop("last_date", "n_rows")


def line_aggregates(value: Column) -> dict[str, Column]:
    """Return the aggregate expressions that summarize a chart line's non-null points."""
    non_null_date = when(value.isNotNull(), col("obs_date"))
    return {
        "n_points": count(value),
        "first_date": F.min(non_null_date),
        "low_value": F.min(value),
        "high_value": F.max(value),
        "end_value": max_by(value, non_null_date),
    }


def count_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the shaded intervals per chart, omitting charts that have none."""
    return spans.groupBy(*keys).agg(count("*").alias("n_spans"))


def summarize_charts(points: DataFrame, spans: DataFrame) -> DataFrame:
    """Return one summary row per panel, chart and line, to check a report without rendering it."""
    aggregates = [
        expr.alias(name) for name, expr in line_aggregates(col("value")).items()
    ]
    lines = points.groupBy(*CHART_KEYS, "series").agg(*aggregates)
    return lines.join(count_spans(spans, CHART_KEYS), CHART_KEYS, "left").fillna(
        {"n_spans": 0}
    )
