"""Compare two-block rolling windows with closed-form results and Spark's native sliding windows."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, stddev_pop, unix_date

from spreadloom.operators import rolling
from tests.helpers import assert_tables_equal, nth_day, collect_sorted_rows, table

SCHEMA = "panel_id bigint, obs_date date, x double"


def compute_zscores(spark, values, step_days=1):
    rows = [(1, nth_day(step_days * n), value) for n, value in enumerate(values)]
    scored_df = rolling.with_zscores(table(spark, SCHEMA, rows), ["x"])
    return [z for _, z in collect_sorted_rows(scored_df, "obs_date", "x_z90")]


@pytest.fixture(scope="module")
def ragged(spark):
    """Return irregular time series around the Unix epoch with isolated nulls and long null runs."""
    rng = random.Random(1)
    rows = [
        (
            panel_id,
            nth_day(n),
            None if rng.random() < 0.2 or n % 400 < 110 else rng.gauss(5, 2),
        )
        for panel_id in range(3)
        for n in rng.sample(range(-20300, -19000), 700)
    ]
    return table(spark, SCHEMA, rows)


@pytest.mark.parametrize("step", [1, 7])
def test_zscore_window_counts_rows_not_days(spark, step):
    window_sizes = [min(n, 90) for n in range(30, 201)]
    expected = [None] * 29 + [math.sqrt(3 * (n - 1) / (n + 1)) for n in window_sizes]
    assert compute_zscores(spark, range(200), step) == pytest.approx(expected)


def test_leading_nulls_do_not_count_towards_min_values(spark):
    scores = compute_zscores(spark, [None] * 10 + list(range(40)))
    assert [z is None for z in scores] == [True] * 39 + [False] * 11


@pytest.mark.parametrize("level", [0.1, 123456789.1])
def test_zscore_is_null_for_constant_window_even_after_spike(spark, level):
    scores = compute_zscores(spark, [level] * 40 + [1e12] + [level] * 200)
    assert [z is None for z in scores] == [True] * 40 + [False] * 90 + [True] * 111


@pytest.mark.parametrize("size", [1, 2, 90])
@pytest.mark.parametrize("by_days", [False, True])
def test_moments_and_extremes_match_native_sliding_window(ragged, size, by_days):
    panel_window = Window.partitionBy("panel_id").orderBy(unix_date("obs_date"))
    sliding_window = (
        panel_window.rangeBetween if by_days else panel_window.rowsBetween
    )(1 - size, 0)
    frame = rolling.trailing_days_frame(size) if by_days else rolling.RowFrame(size)
    aggregates = {
        "n": count,
        "mean": avg,
        "std": stddev_pop,
        "high": F.max,
        "low": F.min,
    }
    expected_df = ragged.withColumns(
        {f"x_{n}": f("x").over(sliding_window) for n, f in aggregates.items()}
    )
    moments_df = rolling.with_moments(ragged, ["x"], frame, min_values=1)
    assert_tables_equal(
        rolling.with_extremes(moments_df, ["x"], frame).toArrow(), expected_df.toArrow()
    )


def test_rolling_year_from_leap_day_includes_february_28(spark):
    leap_day = nth_day(60)
    year_before = nth_day(60 - 366)
    rows = [
        (1, nth_day(60 - 367), 9.0),
        (1, year_before, 5.0),
        (1, leap_day, 1.0),
        (1, nth_day(61), 2.0),
    ]
    extremes_df = rolling.with_extremes(table(spark, SCHEMA, rows), ["x"])
    assert collect_sorted_rows(extremes_df, "obs_date", "x_high")[2:] == [
        (leap_day, 5.0),
        (nth_day(61), 2.0),
    ]
