"""Trailing-window filters, series selection and unit conversion for panels.

Apply these after forward-filling and z-scoring, which need the full history of every series.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from spreadloom.functions.panel import (
    PANEL_KEYS,
    full_partition_window,
    has,
    get_available_series,
    in_trailing_years,
    stack_rows,
    series_col,
)
from spreadloom.series import (
    PANEL_COLUMNS,
    RANGE_YEARS,
    get_column_names,
    get_series_kind,
    get_legend_label,
    get_range_years,
    get_unit_factor,
)


def with_as_of_date(panel: DataFrame, keys: Sequence[str] = PANEL_KEYS) -> DataFrame:
    """Add ``as_of_date``, the panel's latest date and the end of every trailing window."""
    return panel.withColumn(
        "as_of_date", F.max("obs_date").over(full_partition_window(keys))
    )


def filter_trailing_window(
    panel: DataFrame, range_label: str, keys: Sequence[str] = PANEL_KEYS
) -> DataFrame:
    """Filter each panel to its last ``1Y``, ``3Y``, ``5Y`` or ``20Y``; other labels raise an error."""
    return with_as_of_date(panel, keys).filter(
        in_trailing_years(get_range_years(range_label))
    )


def with_range_label(trailing_df: DataFrame) -> DataFrame:
    """Label each row with the shortest trailing window that contains it."""
    labels = [
        when(in_trailing_years(years), label) for label, years in RANGE_YEARS.items()
    ]
    return trailing_df.withColumn("range_label", coalesce(*labels))


def is_complete(series_names: Sequence[str]) -> Column:
    """Check that a row is non-null for every given series present in its panel."""
    return reduce(
        and_, [~has(name) | series_col(name).isNotNull() for name in series_names]
    )


def select_series(panel: DataFrame, requested_series: Sequence[str]) -> DataFrame:
    """Unpivot the requested series to long format, numbered in request order within each panel.

    Series that are unknown or absent from a panel are skipped. Rows with null values are kept.
    """
    names = [
        name
        for name in get_available_series(panel, dict.fromkeys(requested_series))
        if name in PANEL_COLUMNS
    ]
    if not names:
        return select_series(panel, get_available_series(panel, PANEL_COLUMNS)).limit(0)
    presence_flags = [has(name).cast("int") for name in names]
    stacked_series = stack_rows(
        {
            "series": name,
            "place": reduce(add, presence_flags[: index + 1]),
            "label": get_legend_label(name),
            "value": series_col(name),
            "is_present": has(name),
        }
        for index, name in enumerate(names)
    )
    long_df = panel.select(
        "panel_id", "obs_date", stacked_series, is_complete(names).alias("is_complete")
    )
    return long_df.filter("is_present").drop("is_present")


def convert_units(
    panel: DataFrame, unit: str, series_names: Sequence[str] | None = None
) -> DataFrame:
    """Convert the given series (default: all rates) to ``Percent`` or ``bps``, skipping missing ones."""
    factor = get_unit_factor(unit)
    if factor == 1.0:
        return panel
    if series_names is None:
        series_names = [
            name for name in PANEL_COLUMNS if get_series_kind(name) == "rate"
        ]
    return panel.withColumns(
        {
            c: col(c) * factor
            for c in get_column_names(get_available_series(panel, series_names))
        }
    )
