"""Tests for panel alignment, forward fill, selection and summaries, using hand-computed cases."""

import math
from datetime import date

import pytest

from spreadloom.operators import panel, selection
from spreadloom.operators.summary import summarize
from spreadloom.plans.common import read_observations
from tests.helpers import (
    assert_tables_equal,
    nth_day,
    make_observations,
    collect_sorted_rows,
    make_snapshot_rows,
    table,
)

MAY_1 = date(2024, 5, 1)
MAY_30 = date(2024, 5, 30)
MAY_31 = date(2024, 5, 31)
JUNE_1 = date(2024, 6, 1)
JUNE_3 = date(2024, 6, 3)
UNEVEN_CALENDARS = {
    "IG_OAS": {MAY_30: 0.85, MAY_31: None, JUNE_3: 0.87},
    "HY_OAS": {MAY_31: 3.20, JUNE_3: 3.15},
    "BAA_YIELD": {MAY_1: 5.95, JUNE_1: 5.82},
    "DGS10": {MAY_30: 4.55, MAY_31: 4.51, JUNE_3: 4.41},
}


def test_series_are_forward_filled_before_computing_spreads(spark):
    filled_df = panel.build_filled_panel(make_observations(spark, **UNEVEN_CALENDARS))
    assert collect_sorted_rows(
        filled_df, "obs_date", "ig_oas", "hy_ig_spread", "baa_10y_spread", "twos_tens"
    ) == [
        (MAY_1, None, None, None, None),
        (MAY_30, 0.85, None, 5.95 - 4.55, None),
        (MAY_31, 0.85, 3.20 - 0.85, 5.95 - 4.51, None),
        (JUNE_1, 0.85, 3.20 - 0.85, 5.82 - 4.51, None),
        (JUNE_3, 0.87, 3.15 - 0.87, 5.82 - 4.41, None),
    ]


def test_summary_omits_absent_metric_but_keeps_all_null_metric(spark):
    expected = [
        (1, "HY OAS", 3.15, 3.20, 3.15),
        (2, "IG OAS", 0.87, 0.87, 0.85),
        (3, "HY – IG", 2.28, 2.35, 2.28),
        (4, "Baa – 10y", 1.41, 1.44, 1.31),
    ]
    columns = ["ord", "metric", "current_value", "high_1y", "low_1y"]
    absent_df = summarize(
        panel.build_filled_panel(make_observations(spark, **UNEVEN_CALENDARS))
    )
    all_null_df = summarize(
        panel.build_filled_panel(
            make_observations(spark, **UNEVEN_CALENDARS, DGS2={MAY_1: None})
        )
    )
    assert collect_sorted_rows(absent_df, *columns) == expected
    assert collect_sorted_rows(all_null_df, *columns) == [
        *expected,
        (5, "2s10s", None, None, None),
    ]


def test_newer_snapshot_fully_replaces_older_snapshot(spark):
    rows = [
        *make_snapshot_rows("IG_OAS", [1.0, 2.0, 3.0], fetched=nth_day(10)),
        *make_snapshot_rows("IG_OAS", [1.5, None], fetched=nth_day(11)),
        *make_snapshot_rows("HY_OAS", [4.0], fetched=nth_day(9)),
    ]
    aligned_df = panel.align_series(table(spark, "observations", rows * 2))
    assert collect_sorted_rows(aligned_df, "obs_date", "ig_oas", "hy_oas") == [
        (nth_day(1), 1.5, 4.0),
        (nth_day(2), None, None),
    ]


def test_forward_fill_treats_nan_and_infinity_as_null(spark):
    filled_df = panel.build_filled_panel(
        make_observations(spark, IG_OAS=[math.nan, 1.0, math.inf, -math.inf])
    )
    assert [v for _, v in collect_sorted_rows(filled_df, "obs_date", "ig_oas")] == [
        None,
        1.0,
        1.0,
        1.0,
    ]


def test_forward_fill_is_idempotent(spark, odd_dir):
    filled_df = panel.forward_fill(
        panel.align_series(read_observations(spark, odd_dir))
    )
    assert_tables_equal(
        panel.forward_fill(filled_df.repartition(7)).toArrow(), filled_df.toArrow()
    )


def test_last_panel_rows_match_filled_panel_on_as_of_date(spark, odd_dir):
    observations = read_observations(spark, odd_dir)
    actual_df = panel.get_last_panel_rows(observations)
    filled_df = panel.build_filled_panel(observations)
    expected_df = selection.with_as_of_date(filled_df).filter("obs_date = as_of_date")
    assert_tables_equal(
        actual_df.toArrow(), expected_df.select(actual_df.columns).toArrow()
    )


def test_trailing_year_from_leap_day_starts_on_february_28(spark):
    dates = [date(2023, 2, 27), date(2023, 2, 28), date(2024, 2, 29)]
    aligned_df = panel.align_series(
        make_observations(spark, IG_OAS=dict.fromkeys(dates, 1.0))
    )
    window_df = selection.filter_trailing_window(aligned_df, "1Y")
    assert collect_sorted_rows(window_df, "obs_date") == [(d,) for d in dates[1:]]


@pytest.mark.parametrize("label", ["10Y", "5y", " 1Y", ""])
def test_unknown_window_label_raises(spark, label):
    with pytest.raises(ValueError, match="unknown window"):
        selection.filter_trailing_window(
            table(spark, "panel_id bigint, obs_date date", []), label
        )


def test_summary_scales_then_rounds_half_to_even(spark):
    values = [0.125, 0.545, 1.005, 1.015, 2.675, 0.8249]
    rows = [
        row
        for n, value in enumerate(values)
        for row in make_snapshot_rows("IG_OAS", [value], n)
    ]
    filled_df = panel.build_filled_panel(table(spark, "observations", rows))
    percent = collect_sorted_rows(summarize(filled_df), "panel_id", "current_value")
    bps = collect_sorted_rows(
        summarize(filled_df, unit="bps"), "panel_id", "current_value"
    )
    assert [value for _, value in percent] == [0.12, 0.55, 1.0, 1.01, 2.68, 0.82]
    assert [value for _, value in bps] == [12.0, 55.0, 100.0, 101.0, 268.0, 82.0]


def test_convert_units_affects_only_rate_or_specified_columns(spark):
    schema = "ig_oas double, twos_tens double, ig_oas_z90 double, usrec double"
    df = table(spark, schema, [(1, 1, 1, 1)])
    assert collect_sorted_rows(selection.convert_units(df, "bps")) == [(100, 100, 1, 1)]
    assert collect_sorted_rows(
        selection.convert_units(df, "bps", ["IG_OAS_Z90", "NOPE"])
    ) == [(1, 1, 100, 1)]
    assert collect_sorted_rows(selection.convert_units(df, "Percent")) == [(1, 1, 1, 1)]
    with pytest.raises(ValueError, match="unknown unit"):
        selection.convert_units(df, "BPS")


def test_select_series_numbers_available_series_in_request_order(spark):
    filled_df = panel.build_filled_panel(
        make_observations(spark, IG_OAS=[1.0], DGS5=[None, 2.0])
    )
    selected_df = selection.select_series(
        filled_df, ["BBB_OAS", "DGS5", "ig_oas", "IG_OAS", "DGS5"]
    )
    assert collect_sorted_rows(
        selected_df, "obs_date", "place", "label", "value", "is_complete"
    ) == [
        (nth_day(1), 1, "DGS5", None, False),
        (nth_day(1), 2, "IG OAS", 1.0, False),
        (nth_day(2), 1, "DGS5", 2.0, True),
        (nth_day(2), 2, "IG OAS", 1.0, True),
    ]
    empty_df = selection.select_series(filled_df, ["CCC_OAS"])
    assert empty_df.isEmpty() and empty_df.dtypes == selected_df.dtypes
