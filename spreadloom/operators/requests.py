"""Resolve user requests for panel views.

A panel can receive any number of requests, but there are only four date ranges and two units.
Results are computed once per *window* (panel, range and unit) and attached to the requests last,
with a salted join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    coalesce,
    col,
    datediff,
    last,
    lit,
    map_from_arrays,
    struct,
    when,
)

from spreadloom.functions.panel import (
    full_partition_window,
    has,
    has_any_series,
    in_trailing_years,
    in_recession,
    cumulative_window,
    stack_rows,
    series_col,
)
from spreadloom.operators.charts import line_aggregates, count_spans
from spreadloom.operators.joins import salted_join
from spreadloom.operators.runs import with_positions
from spreadloom.series import (
    CREDIT_SPREADS,
    GRADES,
    RANGE_YEARS,
    RATING_BUCKETS,
    STANDARD_SERIES,
    UNIT_FACTORS,
)
from spreadloom.sizing import spread, estimate_stored_bytes

WINDOW_KEYS = ["panel_id", "range_label", "unit"]
VIEW_KEYS = [*WINDOW_KEYS, "bucket_names", "shade_recessions", "include_ig_hy"]
VIEW_SERIES = (*CREDIT_SPREADS, "HY_IG_SPREAD")
DEFAULT_OPTIONS = {
    "range_label": "5Y",
    "unit": "bps",
    "shade_recessions": True,
    "include_ig_hy": True,
}

_STAT_FIELDS = ("n_points", "low_value", "high_value", "end_value")


def resolve_options(requests: DataFrame) -> DataFrame:
    """Apply default options, deduplicate requests and set ``reason`` where options are invalid."""
    buckets = array_intersect(
        lit(list(RATING_BUCKETS)), coalesce("bucket_names", array())
    )
    reason = when(~col("range_label").isin(*RANGE_YEARS), "unknown_range_label").when(
        ~col("unit").isin(*UNIT_FACTORS), "unknown_unit"
    )
    resolved = requests.fillna(DEFAULT_OPTIONS).withColumn("bucket_names", buckets)
    return (
        resolved.select("request_id", *VIEW_KEYS)
        .distinct()
        .withColumn("reason", reason)
    )


def build_window_points(panel: DataFrame, valid_requests: DataFrame) -> DataFrame:
    """Return each requested window's rows in its unit, with one column per chartable series."""
    factor = _map_lookup(UNIT_FACTORS, "unit")
    return (
        with_positions(panel)
        .join(valid_requests.select(*WINDOW_KEYS).distinct(), "panel_id")
        .filter(in_trailing_years(_map_lookup(RANGE_YEARS, "range_label")))
        .select(
            *WINDOW_KEYS,
            "series_mask",
            "obs_date",
            "row_no",
            "next_date",
            in_recession().alias("in_recession"),
            *[(series_col(name) * factor).alias(name.lower()) for name in VIEW_SERIES],
        )
    )


def compute_window_stats(points: DataFrame, spans: DataFrame) -> DataFrame:
    """Return one row per window with a statistics struct per series and the recession count."""
    structs = []
    for name in VIEW_SERIES:
        stats = line_aggregates(series_col(name))
        structs.append(
            struct(*[stats[f].alias(f) for f in _STAT_FIELDS]).alias(name.lower())
        )
    windows = points.groupBy(*WINDOW_KEYS, "series_mask").agg(*structs)
    return windows.join(count_spans(spans, WINDOW_KEYS), WINDOW_KEYS, "left").fillna(
        {"n_spans": 0}
    )


def join_window_stats(requests: DataFrame, window_stats: DataFrame) -> DataFrame:
    """Join resolved requests to their window statistics, setting ``reason`` if there are none."""
    joined = salted_join(requests, window_stats, WINDOW_KEYS, "request_id", "left")
    no_data_reason = when(col("series_mask").isNull(), "no_panel_data")
    return joined.withColumn("reason", coalesce("reason", no_data_reason))


def build_view_lines(request_stats: DataFrame) -> DataFrame:
    """Return one row per valid request and line in its ``main``, ``spread`` and ``ladder`` charts."""
    always = lit(True)
    has_ladder = has_any_series(RATING_BUCKETS)
    line_specs = [
        *[("main", name, always) for name in GRADES],
        *[
            ("main", name, array_contains("bucket_names", name))
            for name in RATING_BUCKETS
        ],
        ("spread", "HY_IG_SPREAD", always),
        *[("ladder", name, always) for name in RATING_BUCKETS],
        *[("ladder", name, col("include_ig_hy") & has_ladder) for name in GRADES],
    ]
    lines = stack_rows(
        {
            "chart": chart,
            "series": name,
            "figures": series_col(name),
            "is_drawn": enabled & has(name),
        }
        for chart, name, enabled in line_specs
    )
    is_shaded = col("shade_recessions") & (col("chart") != "spread")
    return (
        request_stats.filter(col("reason").isNull())
        .select("*", lines)
        .filter("is_drawn")
        .withColumn("n_spans", when(is_shaded, col("n_spans")).otherwise(0))
        .select("request_id", *VIEW_KEYS, "chart", "series", "figures.*", "n_spans")
    )


def get_values_as_of(requests: DataFrame, aligned: DataFrame) -> DataFrame:
    """Return, per request and panel series, the latest value on or before the request date.

    The as-of join unions the distinct request dates with the panel rows and forward-fills once,
    which avoids comparing each request with the full history.
    """
    request_date = col("requested_at").cast("date").alias("obs_date")
    dated_requests = (
        requests.select("request_id", "panel_id", request_date).dropna().distinct()
    )
    lookup_dates = dated_requests.select(
        "panel_id", "obs_date", lit(True).alias("is_asked")
    ).distinct()
    order_cols = ["obs_date", "is_asked"]
    fill_window = cumulative_window().orderBy(*order_cols)
    fill_exprs = {
        "series_mask": F.max("series_mask").over(
            full_partition_window().orderBy(*order_cols)
        )
    }
    for name in STANDARD_SERIES:
        value_date = when(series_col(name).isNotNull(), col("obs_date"))
        fill_exprs[name.lower()] = last(series_col(name), ignorenulls=True).over(
            fill_window
        )
        fill_exprs[f"{name}_date"] = F.max(value_date).over(fill_window)
    combined = aligned.unionByName(lookup_dates, allowMissingColumns=True)
    filled = spread(combined, estimate_stored_bytes(aligned), "panel_id").withColumns(
        fill_exprs
    )
    values = stack_rows(
        {
            "series": name,
            "value": series_col(name),
            "value_date": col(f"{name}_date"),
            "age_days": datediff("obs_date", f"{name}_date"),
            "is_present": has(name),
        }
        for name in STANDARD_SERIES
    )
    joined = salted_join(
        dated_requests,
        filled.filter("is_asked"),
        ["panel_id", "obs_date"],
        "request_id",
    )
    return joined.select("request_id", values).filter("is_present").drop("is_present")


def _map_lookup(mapping: dict[str, float], key_col: str) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[
        col(key_col)
    ]
