"""Tests for recession spans and the rating ladder, using hand-computed cases."""

import pytest

from spreadloom.operators import ladder, runs
from spreadloom.operators.panel import align_series, build_filled_panel
from spreadloom.series import RATING_BUCKETS
from tests.helpers import (
    nth_day,
    make_observations,
    collect_sorted_rows,
    make_snapshot_rows,
    table,
)

ABSENT = object()


@pytest.mark.parametrize(
    ("readings", "skip_nulls", "expected"),
    [
        ([0, 1, 1, 0, 1], True, [(2, 4, False), (5, 5, True)]),
        ([1, None, 1, 0], True, [(1, 4, False)]),
        ([1, None, 1, 0], False, [(1, 2, False), (3, 4, False)]),
        ([0, 1, None], True, [(2, 2, True)]),
        ([0, 1, None], False, [(2, 3, False)]),
        ([0.5, 0.51, 0], True, [(2, 3, False)]),
        ([0, 0], True, []),
    ],
)
def test_recession_span_ends_on_first_non_recession_row(
    spark, readings, skip_nulls, expected
):
    spans_df = runs.find_recession_spans(
        align_series(make_observations(spark, USREC=readings), ["USREC"]), skip_nulls
    )
    assert collect_sorted_rows(spans_df, "span_start", "span_end", "is_open") == [
        (nth_day(start), nth_day(end), is_open) for start, end, is_open in expected
    ]


def test_ongoing_recession_starts_on_first_row_of_window(spark):
    observations = make_observations(
        spark, USREC={nth_day(1): 1, nth_day(500): 0}, IG_OAS={nth_day(200): 1.0}
    )
    spans_df = runs.window_recession_spans(
        build_filled_panel(observations), ["1Y", "3Y"]
    )
    assert collect_sorted_rows(spans_df, "range_label", "span_start", "span_end") == [
        ("1Y", nth_day(200), nth_day(500)),
        ("3Y", nth_day(1), nth_day(500)),
    ]


def test_ladder_check_compares_only_available_buckets(spark):
    cases = [
        ((0.4, 0.5, 0.7, 1.0), (4, nth_day(1), True, None)),
        ((0.5000005, 0.5, 0.7, 1.0), (4, nth_day(1), True, None)),
        ((0.500002, 0.5, 1.7, 1.0), (4, nth_day(1), False, "AAA_OAS")),
        ((0.8, ABSENT, 0.7, ABSENT), (2, nth_day(1), False, "AAA_OAS")),
        ((0.4, ABSENT, ABSENT, ABSENT), (1, nth_day(1), None, None)),
        ((0.4, None, 1.7, 1.0), (4, None, None, None)),
    ]
    rows = [
        make_snapshot_rows(bucket, [value], panel_id)[0]
        for panel_id, (values, _) in enumerate(cases)
        for bucket, value in zip(RATING_BUCKETS, values)
        if value is not ABSENT
    ]
    checked_df = ladder.check_ladder(
        build_filled_panel(table(spark, "observations", rows))
    )
    results = collect_sorted_rows(
        checked_df, "panel_id", "n_buckets", "check_date", "is_ordered", "first_breach"
    )
    assert [row[1:] for row in results] == [expected for _, expected in cases]


@pytest.mark.parametrize(
    ("unit", "caption", "listing"),
    [
        (
            "bps",
            "(bps) as of 2024-01-02: AAA: 1234.50, A: 70.00",
            "AAA: 1234.50bps, A: 70.00bps",
        ),
        (
            "Percent",
            "(%) as of 2024-01-02: AAA: 12.35, A: 0.70",
            "AAA: 12.35%, A: 0.70%",
        ),
    ],
)
def test_ladder_messages_format_values_in_requested_unit(spark, unit, caption, listing):
    panel_df = build_filled_panel(
        make_observations(spark, AAA_OAS=[12.345], A_OAS=[0.6, 0.7])
    )
    [message] = ladder.build_ladder_messages(panel_df, unit).collect()
    assert message.caption == f"Latest quality OAS {caption}"
    assert message.warning == ladder.WARNING_TEMPLATE % ("2024-01-02", listing)
