"""Test the market spread index, risk limit, stress scenarios and spread move attribution."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from spreadloom.models.attribution import attribute_moves
from spreadloom.operators.markets import build_spread_index
from spreadloom.operators.panel import quotes
from spreadloom.operators.scenarios import find_market_recessions, run_stress_test
from spreadloom.plans.analytics import widening_at_risk
from spreadloom.plans.markets import LOG_MOVES_SQL, spread_move_attribution
from tests.helpers import (
    run_duckdb_query,
    to_pandas,
    collect_sorted_rows,
    make_snapshot_rows,
    table,
)


def make_monthly_values(*values):
    """Map consecutive month start dates, beginning January 2023, to the given values."""
    return {
        date(2023 + n // 12, n % 12 + 1, 1): value for n, value in enumerate(values)
    }


def make_panels(spark, *market_sectors):
    """Build a panels DataFrame from (market, sector) pairs, with IDs starting at 1."""
    return table(
        spark,
        "panels",
        [(n, None, *pair, None) for n, pair in enumerate(market_sectors, 1)],
    )


def test_index_returns_to_baseline_after_spike_reverses(spark):
    months = [date(2024, month, 1) for month in range(1, 9)]
    # The first panel in each market has a synthetic outlier; the others diverge and then revert.
    paths = [
        [3.0, 3.1, 3.0, 3.1, 3.0, 3.0, 36.0, 3.0],
        [3.0, 3.1, 3.0, 3.1, 3.0, 3.0, 3.3, 3.0],
        [3.0, 3.1, 3.0, 3.1, 3.0, 3.0, 2.9, 3.0],
    ]
    members = [
        (10 * size + n, size, paths[n]) for size in (1, 2, 3) for n in range(size)
    ]
    rows = [
        row
        for n, _, path in members
        for row in make_snapshot_rows("HY_OAS", dict(zip(months, path)), n)
    ]
    markets = table(
        spark, "panels", [(n, None, str(size), None, None) for n, size, _ in members]
    )
    index = build_spread_index(
        quotes(table(spark, "observations", rows), ["HY_OAS"]), markets
    )
    levels = collect_sorted_rows(index, "month_start", "index_value")
    assert levels[:3] == [(months[0], 100)] * 3
    assert levels[-3:] == [(months[-1], pytest.approx(100))] * 3
    assert max(level for _, level in levels) == pytest.approx(100 * 1.1**0.5)


def test_risk_limit_breach_rate_is_about_one_percent(spark, sample_dir):
    breach_rate = F.sum("n_breaches") / F.sum("n_tested")
    rejection_rate = avg((col("kupiec") > 3.84).cast("int"))
    breach_rate, rejection_rate = (
        widening_at_risk(spark, sample_dir).agg(breach_rate, rejection_rate).first()
    )
    assert 0.008 <= breach_rate <= 0.012 and rejection_rate <= 0.08


def test_recession_requires_majority_and_ends_on_tie_or_missing_month(spark):
    flags = {
        1: make_monthly_values(1, 1, 1, 1, None, 1),
        2: make_monthly_values(1, None, 0.5, 1, None, 0),
    }
    flags[2][date(2023, 6, 20)] = 1
    rows = [
        row
        for n, values in flags.items()
        for row in make_snapshot_rows("USREC", values, n)
    ]
    flags_df = quotes(table(spark, "observations", rows), ["USREC"])
    recessions = find_market_recessions(
        flags_df, make_panels(spark, ("A", None), ("A", None))
    )
    spans = collect_sorted_rows(
        recessions, F.month("first_month"), F.month("last_month")
    )
    assert spans == [(1, 2), (4, 4), (6, 6)]


def test_shock_is_measured_from_prior_twelve_month_low_to_recession_peak(spark):
    # The first recession has no prior data. Its low of 1 is 13 months before the second recession.
    rows = [
        *make_snapshot_rows("USREC", make_monthly_values(1, *[0] * 12, 1, 1, 0)),
        *make_snapshot_rows("HY_OAS", make_monthly_values(1, 2, *[3] * 11, 4, 5, 6)),
        *make_snapshot_rows("HY_OAS", make_monthly_values(8, None), 2),
        *make_snapshot_rows("HY_OAS", make_monthly_values(8), 3),
    ]
    markets = make_panels(spark, ("A", None), ("A", None), ("a", None))
    stressed = collect_sorted_rows(
        run_stress_test(table(spark, "observations", rows), markets)
    )
    scenario = ("HY_OAS", date(2024, 2, 1), date(2024, 3, 1), "A", pytest.approx(2.5))
    assert stressed == [
        (1, *scenario, 6, pytest.approx(15)),
        (2, *scenario, 8, pytest.approx(20)),
    ]


def test_sector_effects_span_markets_and_single_panel_move_is_attributed_to_market(
    spark,
):
    market_sectors = [
        ("A", "Oil "),
        ("A", None),
        ("B", "oil"),
        ("B", " "),
        ("C", "banks"),
        ("C", "oil"),
    ]
    values = enumerate([4.5, 1.5, 1.5, 0.5, 7.0, None, 9.0], 1)
    rows = [(n, "IG_OAS", date(2024, 1, 1), move) for n, move in values]
    moves = table(
        spark, "panel_id bigint, series string, month_start date, move double", rows
    )
    components = collect_sorted_rows(
        attribute_moves(moves, make_panels(spark, *market_sectors))
    )
    expected = [(3, 1, 0.5), (3, -1, -0.5), (1, 1, -0.5), (1, -1, 0.5), (7, 0, 0)]
    np.testing.assert_allclose([row[4:] for row in components], expected)


def test_attribution_matches_panel_level_regression(spark, tables):
    keys = ["series", "month_start", "panel_id"]
    actual = to_pandas(spread_move_attribution(spark, tables)).sort_values(
        keys, ignore_index=True
    )
    moves = (
        run_duckdb_query(tables, LOG_MOVES_SQL)
        .to_pandas()
        .sort_values(keys, ignore_index=True)
    )
    assert len(moves) and actual[keys].equals(moves[keys])
    moves["sector"] = (
        moves.sector.fillna("").str.strip(" ").str.lower().replace("", "unknown")
    )
    components = actual[["move", "market_part", "sector_part", "own_part"]].to_numpy()
    for _, month in moves.groupby(keys[:2]):
        markets, sectors = (
            pd.get_dummies(month[c]).to_numpy(float) for c in ("market", "sector")
        )
        move = month.step.to_numpy()
        market_projection = markets @ np.linalg.pinv(markets)
        sectors /= np.linalg.norm(sectors, axis=0)
        u, singular_values, vt = np.linalg.svd(
            sectors - market_projection @ sectors, full_matrices=False
        )
        nonzero = singular_values > 1e-6
        sector_effect = sectors @ (
            move @ u[:, nonzero] / singular_values[nonzero] @ vt[nonzero]
        )
        market_effect = market_projection @ (move - sector_effect)
        expected = [
            move,
            market_effect,
            sector_effect,
            move - market_effect - sector_effect,
        ]
        np.testing.assert_allclose(components[month.index].T, expected, atol=2e-9)
