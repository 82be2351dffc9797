"""Rolling statistics whose cost is independent of the window frame size.

Spark recomputes a sliding frame for every row, so a 90-row frame costs 90 updates per row. This
module splits the history into blocks the size of the frame. Each frame is then the *head* (prefix)
of its own block plus a *tail* (suffix) of the previous block, and both are running aggregates with
one update per row (van Herk, 1992). The two partial aggregates are merged with the pairwise formula
of Chan, Golub and LeVeque (1979). Values are never subtracted from a sum, so an outlier leaves no
rounding error after it exits the frame. Every window is partitioned by the caller's keys and a
block, so no additional shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_sub,
    expr,
    floor,
    greatest,
    lag,
    least,
    sqrt,
    try_divide,
    unix_date,
    when,
    year,
)

from spreadloom.functions.dates import subtract_years
from spreadloom.functions.numbers import EPSILON, snap_to_zero
from spreadloom.functions.panel import PANEL_KEYS, date_ordered_window, stack_rows
from spreadloom.series import ROLLING_WINDOW_ROWS, MIN_WINDOW_VALUES

# Maps an output name to a SQL aggregate function followed by its input columns.
Aggregates = Mapping[str, tuple[str, ...]]

# Relative tolerance below which the difference between two means is floating-point rounding error.
_MEAN_TOLERANCE = 1e-13
_CUMULATIVE_FRAME_PREFIX = "ROWS BETWEEN UNBOUNDED PRECEDING AND"


@dataclass(frozen=True)
class RowFrame:
    """A frame of the last ``size`` rows, including the current row, regardless of date gaps."""

    size: int = ROLLING_WINDOW_ROWS

    def with_tails(
        self, df: DataFrame, aggregates: Aggregates, keys: Sequence[str]
    ) -> DataFrame:
        """Add tail aggregates over the rest of the block after the row that just left the frame."""
        partition_by = f"PARTITION BY {', '.join(keys)}"
        block = f"(row_number() OVER ({partition_by} ORDER BY obs_date) - 1) div {self.size} AS _block"
        suffix_window = f"{partition_by}, _block ORDER BY obs_date DESC {_CUMULATIVE_FRAME_PREFIX} 1 PRECEDING"
        lag_window = f"{partition_by} ORDER BY _block, obs_date"
        tail_exprs = []
        for name, (function, *_) in aggregates.items():
            default = "0" if function == "count" else "NULL"
            tail_exprs.append(
                f"lag(_rest_{name}, {self.size}, {default}) OVER ({lag_window}) AS _tail_{name}"
            )
        suffixes = df.selectExpr("*", block).selectExpr(
            "*", *_window_expressions(suffix_window, aggregates, "_rest")
        )
        return suffixes.selectExpr("*", *tail_exprs)


@dataclass(frozen=True)
class CalendarFrame:
    """A frame from ``first_day`` of a row's date to that date, looking back at most one ``block``."""

    block: Callable[[str], Column]
    first_day: Callable[[str], Column]

    def with_tails(
        self, df: DataFrame, aggregates: Aggregates, keys: Sequence[str]
    ) -> DataFrame:
        """Add tail aggregates by copying rows to the next block and aggregating in-frame copies."""
        block = self.block("obs_date")
        block_assignments = stack_rows(
            [
                {
                    "_block": block,
                    "_day": self.first_day("obs_date"),
                    "_is_lent": False,
                },
                {"_block": block + 1, "_day": col("obs_date"), "_is_lent": True},
            ]
        )
        partition_by = f"PARTITION BY {', '.join(keys)}, _block"
        tail_window = f"{partition_by} ORDER BY _day DESC, _is_lent DESC {_CUMULATIVE_FRAME_PREFIX} CURRENT ROW"
        tail_exprs = _window_expressions(
            tail_window, aggregates, "_tail", argument="if(_is_lent, {}, NULL)"
        )
        return (
            df.select("*", block_assignments)
            .selectExpr("*", *tail_exprs)
            .filter("NOT _is_lent")
        )


Frame = RowFrame | CalendarFrame
DEFAULT_ROW_FRAME = RowFrame()
TRAILING_YEAR_FRAME = CalendarFrame(year, lambda day: subtract_years(day, 1))


def trailing_days_frame(days: int) -> CalendarFrame:
    """Return a frame covering the last ``days`` calendar days, including the current day."""
    return CalendarFrame(
        lambda day: floor(unix_date(day) / days), lambda day: date_sub(day, days - 1)
    )


def with_moments(
    df: DataFrame,
    columns: Sequence[str],
    frame: Frame = DEFAULT_ROW_FRAME,
    min_values: int = MIN_WINDOW_VALUES,
    keys: Sequence[str] = PANEL_KEYS,
) -> DataFrame:
    """Add ``<column>_n``, ``_mean`` and ``_std`` (population) over the frame's non-null values.

    The mean and standard deviation are null when the frame has fewer than ``min_values`` values.
    """
    moments = []
    for c in columns:
        moments += [
            f"{c}_n",
            f"if({c}_n >= {min_values}, {_merged_mean(c)}, NULL) AS {c}_mean",
            f"if({c}_n >= {min_values}, sqrt({_merged_covariance(c, c)}), NULL) AS {c}_std",
        ]
    partials = _with_partial_aggregates(df, _moment_aggregates(columns), frame, keys)
    return _with_merge_weights(partials, columns).selectExpr(*df.columns, *moments)


def zscore_of(column: str) -> Column:
    """Return a column's z-score from ``with_moments`` output, or null if the frame is constant."""
    deviation = f"({column} - {column}_mean)"
    std = f"{column}_std"
    zscore = f"if(abs({deviation}) <= {EPSILON}, 0, {deviation} / {std})"
    return expr(f"if(nanvl({std}, 0) > {EPSILON}, {zscore}, NULL)")


def with_zscores(
    df: DataFrame,
    columns: Sequence[str],
    size: int = ROLLING_WINDOW_ROWS,
    min_values: int = MIN_WINDOW_VALUES,
    keys: Sequence[str] = PANEL_KEYS,
) -> DataFrame:
    """Add ``<column>_z<size>``, the rolling z-score over the last ``size`` rows."""
    zscores = [zscore_of(c).alias(f"{c}_z{size}") for c in columns]
    moments = with_moments(df, columns, RowFrame(size), min_values, keys)
    return moments.select(*df.columns, *zscores)


def with_extremes(
    df: DataFrame,
    columns: Sequence[str],
    frame: Frame = TRAILING_YEAR_FRAME,
    keys: Sequence[str] = PANEL_KEYS,
) -> DataFrame:
    """Add ``<column>_high`` and ``<column>_low`` over the frame, skipping nulls."""
    aggregates, extremes = {}, []
    for c in columns:
        aggregates |= {f"{c}_high": ("max", c), f"{c}_low": ("min", c)}
        extremes.append(
            greatest(f"_head_{c}_high", f"_tail_{c}_high").alias(f"{c}_high")
        )
        extremes.append(least(f"_head_{c}_low", f"_tail_{c}_low").alias(f"{c}_low"))
    return _with_partial_aggregates(df, aggregates, frame, keys).select(
        *df.columns, *extremes
    )


def compute_move_correlation(
    df: DataFrame,
    y_col: str,
    x_col: str,
    frame: Frame = DEFAULT_ROW_FRAME,
    min_pairs: int = MIN_WINDOW_VALUES,
    keys: Sequence[str] = PANEL_KEYS,
) -> DataFrame:
    """Compute the rolling correlation and beta of first differences in ``y_col`` against ``x_col``."""
    x, y = (col(c) - lag(c).over(date_ordered_window(keys)) for c in (x_col, y_col))
    pairs = df.select(*keys, "obs_date", x.alias("x"), y.alias("y")).withColumns(
        {"x": expr("if(y IS NULL, NULL, x)"), "y": expr("if(x IS NULL, NULL, y)")}
    )
    aggregates = {**_moment_aggregates(["x", "y"]), "x_y": ("covar_pop", "x", "y")}
    merged = (
        _with_merge_weights(
            _with_partial_aggregates(pairs, aggregates, frame, keys), ["x", "y"]
        )
        .filter(col("x_n") >= min_pairs)
        .withColumns(
            {a + b: expr(_merged_covariance(a, b)) for a, b in ["xx", "yy", "xy"]}
        )
    )
    x_std = sqrt("xx")
    y_std = sqrt("yy")
    covariance = col("xy")
    both_vary = least(x_std, y_std) >= EPSILON
    return merged.select(
        *keys,
        "obs_date",
        col("x_n").alias("n_pairs"),
        when(both_vary, snap_to_zero(try_divide(covariance, x_std * y_std))).alias(
            "correlation"
        ),
        when(x_std >= EPSILON, snap_to_zero(try_divide(covariance, "xx"))).alias(
            "beta"
        ),
    )


def _moment_aggregates(columns: Sequence[str]) -> Aggregates:
    """Return aggregates for each column's count ``<c>_n``, mean ``<c>`` and variance ``<c>_<c>``."""
    aggregates = {}
    for c in columns:
        aggregates |= {
            f"{c}_n": ("count", c),
            c: ("avg", c),
            f"{c}_{c}": ("var_pop", c),
        }
    return aggregates


def _with_partial_aggregates(
    df: DataFrame, aggregates: Aggregates, frame: Frame, keys: Sequence[str]
) -> DataFrame:
    """Add ``_head_<name>`` and ``_tail_<name>`` for each aggregate."""
    head_window = f"PARTITION BY {', '.join(keys)}, _block ORDER BY obs_date {_CUMULATIVE_FRAME_PREFIX} CURRENT ROW"
    tails = frame.with_tails(df, aggregates, keys)
    return tails.selectExpr("*", *_window_expressions(head_window, aggregates, "_head"))


def _window_expressions(
    window: str, aggregates: Aggregates, prefix: str, argument: str = "{}"
) -> list[str]:
    return [
        f"{function}({', '.join(map(argument.format, inputs))}) OVER ({window}) AS {prefix}_{name}"
        for name, (function, *inputs) in aggregates.items()
    ]


def _with_merge_weights(partials: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the frame's count, the tail's weight, and the difference between tail and head means.

    Spark generates a single method to merge all columns, and the JVM does not JIT-compile methods
    over 8,000 bytes. These expressions, and those built on them, therefore keep null checks minimal.
    """
    counts, weights = [], []
    for c in columns:
        mean_diff = f"_tail_{c} - _head_{c}"
        counts.append(f"_head_{c}_n + _tail_{c}_n AS {c}_n")
        weights.append(f"nvl(try_divide(_tail_{c}_n, {c}_n), 0) AS _share_{c}")
        weights.append(
            f"if(abs({mean_diff}) > {_MEAN_TOLERANCE} * abs(_head_{c}), {mean_diff}, 0) AS _gap_{c}"
        )
    return partials.selectExpr("*", *counts).selectExpr("*", *weights)


def _merged_mean(c: str) -> str:
    return f"nvl(_head_{c}, _tail_{c}) + _share_{c} * _gap_{c}"


def _merged_covariance(a: str, b: str) -> str:
    """Return SQL for the population covariance of two columns that are null on the same rows."""
    head_weight = f"(1 - _share_{a})"
    tail_weight = f"_share_{a}"
    within_cov = (
        f"{head_weight} * nvl(_head_{a}_{b}, 0) + {tail_weight} * nvl(_tail_{a}_{b}, 0)"
    )
    return f"{within_cov} + {head_weight} * {tail_weight} * _gap_{a} * _gap_{b}"
