"""Rating ladder checks: spreads should increase from AAA through AA and A to BBB."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    format_string,
    get,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from spreadloom.functions.panel import count_available_series, has, series_col
from spreadloom.operators.runs import with_row_numbers, runs
from spreadloom.operators.selection import is_complete
from spreadloom.series import (
    RATING_BUCKETS,
    UNIT_SYMBOLS,
    get_column_names,
    get_unit_factor,
)

# Percentage points by which a better rating's spread may exceed the next one's without a breach.
TOLERANCE = 1e-6

# User-facing messages displayed with the ladder chart.
CAPTION_TEMPLATE = "Latest quality OAS (%s) as of %s: %s"
WARNING_TEMPLATE = "Quality OAS not in typical order at %s: %s. Try Update Data and ensure consistent units."


def get_latest_common_values(panel: DataFrame) -> DataFrame:
    """Return each panel's latest row with all its buckets non-null, and the count of such rows.

    ``obs_date`` and the values are null for a panel with no buckets or no complete row.
    """
    n_buckets = count_available_series(RATING_BUCKETS)
    complete_date = when((n_buckets > 0) & is_complete(RATING_BUCKETS), col("obs_date"))
    return (
        panel.withColumn("complete_on", complete_date)
        .groupBy("panel_id", "series_mask")
        .agg(
            F.max("complete_on").alias("obs_date"),
            count("complete_on").alias("n_complete"),
            *[
                max_by(c, "complete_on").alias(c)
                for c in get_column_names(RATING_BUCKETS)
            ],
        )
    )


def check_ladder(panel: DataFrame) -> DataFrame:
    """Return each panel's latest complete row with the result of checking its bucket order."""
    first_breach = get(order_breaches(), 0)["better_bucket"]
    n_buckets = count_available_series(RATING_BUCKETS)
    is_checkable = (n_buckets >= 2) & col("obs_date").isNotNull()
    return get_latest_common_values(panel).withColumns(
        {
            "n_buckets": n_buckets,
            "check_date": col("obs_date"),
            "is_ordered": when(is_checkable, first_breach.isNull()),
            "first_breach": first_breach,
        }
    )


def build_ladder_messages(panel: DataFrame, unit: str = "bps") -> DataFrame:
    """Build each panel's ladder chart caption, plus a warning if its buckets are out of order."""
    factor = get_unit_factor(unit)
    symbol = UNIT_SYMBOLS[unit]
    date_str = col("check_date").cast("string")

    def format_buckets(suffix: str) -> Column:
        entries = []
        for bucket in RATING_BUCKETS:
            pattern = bucket.removesuffix("_OAS") + ": %.2f%s"
            entry = format_string(pattern, series_col(bucket) * factor, lit(suffix))
            entries.append(when(has(bucket), entry))
        return concat_ws(", ", *entries)

    caption = format_string(CAPTION_TEMPLATE, lit(symbol), date_str, format_buckets(""))
    warning = when(
        ~col("is_ordered"),
        format_string(WARNING_TEMPLATE, date_str, format_buckets(symbol)),
    )
    checked = check_ladder(panel).filter(col("check_date").isNotNull())
    return checked.select(
        "panel_id", caption.alias("caption"), warning.alias("warning")
    )


def order_breaches(is_included: Callable[[str], Column] = has) -> Column:
    """Return an array of a row's out-of-order adjacent bucket pairs, best rating first.

    ``is_included`` selects the buckets to compare on each row; the others are skipped.
    """
    pairs = []
    for next_idx, better in enumerate(RATING_BUCKETS[:-1], start=1):
        breach = lit(None)
        for worse in reversed(RATING_BUCKETS[next_idx:]):
            pair = struct(
                lit(better).alias("better_bucket"),
                lit(worse).alias("worse_bucket"),
                series_col(better).alias("better_value"),
                series_col(worse).alias("worse_value"),
            )
            is_breach = series_col(better) > series_col(worse) + TOLERANCE
            breach = when(is_included(worse), when(is_breach, pair)).otherwise(breach)
        pairs.append(breach)
    return array_compact(array(*pairs))


def find_breach_episodes(panel: DataFrame) -> DataFrame:
    """Find the intervals during which two adjacent buckets were out of order."""
    worst_gap = F.max(col("better_value") - col("worse_value")).alias("worst_gap")
    keys = ["panel_id", "better_bucket", "worse_bucket"]
    breaches = with_row_numbers(panel).select("*", inline(order_breaches()))
    return runs(breaches, keys, worst_gap).selectExpr(
        "panel_id",
        "better_bucket",
        "span_start AS first_date",
        "worse_bucket",
        "last_date",
        "n_rows",
        "worst_gap",
        "is_open",
    )
