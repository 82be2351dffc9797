"""Column expressions and window specifications for panel rows.

All panels share one wide table, where an absent series and an all-null series look the same. The
``series_mask`` bitmask distinguishes them, with one bit set for each standard series in the panel.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import bit_count, col, expr, lit, stack

from spreadloom.functions.dates import subtract_years
from spreadloom.series import RECESSION, STANDARD_SERIES, get_input_series

PANEL_KEYS = ("panel_id",)
SERIES_KEYS = ("panel_id", "series")
RECESSION_THRESHOLD = 0.5


def series_col(name: str) -> Column:
    """Return the panel column for a series or metric."""
    return col(name.lower())


def get_available_series(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the series and metric names that have a column in the wide DataFrame."""
    columns = set(df.columns)
    return [name for name in names if name.lower() in columns]


def series_bitmask(*names: str) -> int:
    """Return the bitmask of the standard series that the named columns depend on."""
    return sum(
        1 << STANDARD_SERIES.index(series) for series in get_input_series(*names)
    )


def series_bit(names: Sequence[str] = STANDARD_SERIES) -> Column:
    """Return the bit for the row's ``series``, or null if it is not in ``names``."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {series_bitmask(name)}" for name in names
    )
    return expr(f"CASE series {when_clauses} END")


def has(name: str, mask: str = "series_mask") -> Column:
    """Check whether the panel has a column, even if all null. Derived columns need all inputs."""
    return expr(f"{mask} & {series_bitmask(name)} = {series_bitmask(name)}")


def has_any_series(names: Iterable[str]) -> Column:
    """Check whether the panel has at least one of the named columns."""
    return reduce(or_, [has(name) for name in names])


def count_available_series(names: Sequence[str]) -> Column:
    """Count how many of the named standard series the panel has."""
    return bit_count(col("series_mask").bitwiseAND(series_bitmask(*names)))


def in_recession() -> Column:
    """Check whether the recession indicator exceeds the threshold, treating null as false."""
    return expr(f"nvl({RECESSION.lower()} > {RECESSION_THRESHOLD}, false)")


def in_trailing_years(years: Column | int) -> Column:
    """Check whether a row is in the trailing window ending on ``as_of_date``, bounds inclusive."""
    return col("obs_date") >= subtract_years("as_of_date", years)


def date_ordered_window(
    keys: Sequence[str] = PANEL_KEYS, order: str = "obs_date"
) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date."""
    return Window.partitionBy(*keys).orderBy(order)


def cumulative_window(
    keys: Sequence[str] = PANEL_KEYS, order: str = "obs_date"
) -> WindowSpec:
    """Return a window from the start of the partition through the current row."""
    return date_ordered_window(keys, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def full_partition_window(
    keys: Sequence[str] = PANEL_KEYS, order: str = "obs_date"
) -> WindowSpec:
    """Return a window over the whole partition, ordered so it shares a sort with the other windows."""
    return date_ordered_window(keys, order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def stack_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator that emits one row per mapping of column name to expression or literal.

    Spark preserves partitioning through a generator but not through ``unpivot``, so grouping the
    result by panel needs no extra shuffle.
    """
    rows = list(rows)
    values = [lit(row[name]) for row in rows for name in rows[0]]
    return stack(lit(len(rows)), *values).alias(*rows[0])
