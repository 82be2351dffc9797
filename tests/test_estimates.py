"""Check recursive and approximate algorithms against brute force on sample and edge-case data."""

import random
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest

from spreadloom.operators import families, neighbors, recursive, sketches
from spreadloom.operators.components import find_connected_components
from spreadloom.operators.medians import compute_exact_medians
from spreadloom.operators.resample import compute_monthly_moves
from spreadloom.plans import analytics, sql
from spreadloom.plans import markets as market_queries
from spreadloom.plans.common import read_observations
from spreadloom.series import GRADES
from spreadloom.sources.inputs import read_input
from tests.helpers import (
    assert_tables_equal,
    run_duckdb_query,
    query_reference_profiles,
    query_reference_panels,
    to_pandas,
    collect_sorted_rows,
    table,
)


def segmentation_cost(values, starts):
    segments = [
        np.array(values[start:end]) for start, end in pairwise([*starts, len(values)])
    ]
    return sum(((segment - segment.mean()) ** 2).sum() + 2 for segment in segments)


def min_segmentation_cost(values):
    min_costs = [0.0]
    for end in range(1, len(values) + 1):
        deltas = np.array(values[:end][::-1]) - values[end - 1]
        errors = np.cumsum(deltas**2) - np.cumsum(deltas) ** 2 / np.arange(1, end + 1)
        min_costs.append((errors[::-1] + min_costs).min() + 2)
    return min_costs[-1]


def assert_neighbor_recall(actual, profiles):
    """Assert k = min(5, n - 1) ranked neighbors per panel, exact similarities and recall >= 90%."""
    similarity = profiles.T.corr().to_numpy().copy()
    np.fill_diagonal(similarity, -np.inf)
    k = min(5, len(profiles) - 1)
    actual = actual.sort_values(["panel_id", "place"])
    panel_idx, neighbor_idx = (
        profiles.index.get_indexer(actual[c]) for c in ("panel_id", "neighbor_id")
    )
    assert list(actual.place) == list(range(1, k + 1)) * len(profiles)
    assert not actual.duplicated(["panel_id", "neighbor_id"]).any()
    assert not (actual.groupby("panel_id").similarity.diff() > 0).any()
    np.testing.assert_allclose(
        actual.similarity, similarity[panel_idx, neighbor_idx], atol=1e-12
    )
    assert (
        actual.similarity >= np.sort(similarity)[panel_idx, -k] - 1e-9
    ).mean() >= 0.9


def test_ewma_matches_reference_recurrence(spark, tables):
    expected = []
    quotes = query_reference_panels(
        tables, f"FROM quotes WHERE series IN {GRADES} ORDER BY obs_date"
    )
    for _, series in quotes.groupby(["panel_id", "series"]):
        level, variance = series.value.iloc[0], None
        expected.append((level, level, np.nan))
        for previous, value in pairwise(series.value):
            squared_diff = (value - previous) ** 2
            level = 0.94 * level + 0.06 * value
            variance = (
                squared_diff
                if variance is None
                else 0.94 * variance + 0.06 * squared_diff
            )
            expected.append((value, level, variance**0.5))
    result = analytics.ewma_volatility(spark, tables).orderBy(
        "panel_id", "series", "obs_date"
    )
    actual = result.select("value", "smoothed", "volatility").toArrow()
    np.testing.assert_allclose(actual.to_pandas(), expected, rtol=1e-12, atol=1e-15)
    assert actual["volatility"].null_count == np.isnan(expected).sum()


def test_optimal_partition_matches_exhaustive_search():
    rng = random.Random(2)
    for length in [*range(1, 10)] * 5:
        values = [rng.choice([0, 0.5, 3, 3, -2, 1e7]) for _ in range(length)]
        splits = [
            (0, *cuts)
            for n in range(length)
            for cuts in combinations(range(1, length), n)
        ]
        cost, starts = recursive.find_optimal_partition(
            np.array(values, float), penalty=2
        )
        assert cost == pytest.approx(segmentation_cost(values, starts))
        assert cost == pytest.approx(
            min(segmentation_cost(values, split) for split in splits)
        )


def test_change_points_minimize_segmentation_cost(spark, tables):
    closes = query_reference_panels(
        tables, "FROM closes WHERE series = 'HY_OAS' ORDER BY month_start"
    )
    actual = {
        row.panel_id: row
        for row in analytics.spread_change_points(spark, tables).collect()
    }
    assert set(actual) == set(closes.panel_id)
    for panel_id, months in closes.groupby("panel_id"):
        row, values = actual[panel_id], list(months.close_value)
        starts = [list(months.month_start).index(start) for start in row.segment_starts]
        assert (row.n_months, row.n_segments, starts[0]) == (
            len(values),
            len(starts),
            0,
        )
        assert row.cost == pytest.approx(segmentation_cost(values, starts), rel=1e-9)
        assert row.cost == pytest.approx(min_segmentation_cost(values), rel=1e-9)


def test_quantile_rank_error_is_within_half_a_percent(spark, tables):
    keys = ["market", "series", "obs_year"]
    pools = query_reference_panels(
        tables,
        """SELECT market, series, year(obs_date) AS obs_year, list(value) AS pool
        FROM quotes JOIN panels USING (panel_id) WHERE series <> 'USREC' GROUP BY ALL""",
    )
    actual = to_pandas(market_queries.approx_spread_quantiles(spark, tables))
    for row in actual.merge(pools, on=keys, how="outer", validate="1:1").itertuples():
        estimates = [getattr(row, name) for name in sketches.QUANTILES]
        assert row.n_values == len(row.pool) and estimates == sorted(estimates)
        for estimate, probability in zip(estimates, sketches.QUANTILES.values()):
            assert (row.pool < estimate).mean() <= probability + 0.005
            assert (row.pool <= estimate).mean() >= probability - 0.005


def test_market_percentiles_are_monotonic_and_within_one_percent(spark, tables):
    query = f"FROM quotes JOIN panels USING (panel_id) WHERE series IN ({sql.CREDIT_SPREADS_LIST})"
    quotes = query_reference_panels(tables, query).sort_values("obs_date")
    actual = to_pandas(market_queries.approx_market_percentile(spark, tables))
    latest = quotes.groupby(["panel_id", "series"]).value.last()
    assert list(actual.sort_values(["panel_id", "series"]).current_value) == list(
        latest
    )
    for key, ranked in actual.sort_values("current_value").groupby(
        ["market", "series"]
    ):
        pool = np.sort(quotes.groupby(["market", "series"]).value.get_group(key))
        min_rank, max_rank = (
            np.searchsorted(pool, ranked.current_value, s) for s in ("left", "right")
        )
        assert (
            ranked.n_pool == len(pool)
        ).all() and ranked.percentile.is_monotonic_increasing
        assert ranked.percentile.between(
            min_rank / len(pool) - 0.01, max_rank / len(pool) + 0.01
        ).all()


def test_approx_coverage_is_within_five_percent(spark, tables):
    exact = query_reference_panels(
        tables,
        """SELECT series, coalesce(year(obs_date)::TEXT, 'all') AS period, count(*) AS n,
            count(DISTINCT panel_id) AS panels, count(DISTINCT (panel_id, obs_date)) AS points
        FROM observations GROUP BY series, ROLLUP (year(obs_date))""",
    )
    actual = to_pandas(market_queries.approx_store_coverage(spark, tables))
    joined = actual.merge(exact, on=["series", "period"], how="outer", validate="1:1")
    assert (joined.n_rows == joined.n).all()
    for name in ("panels", "points"):
        assert (
            abs(joined[f"approx_{name}"] - joined[name])
            <= np.maximum(0.05 * joined[name], 2)
        ).all()


def test_similar_panels_meet_recall_threshold(spark, tables):
    actual = to_pandas(market_queries.approx_similar_panels(spark, tables))
    assert_neighbor_recall(actual, query_reference_profiles(tables))


@pytest.mark.parametrize("count", [2, 6, 3000])
def test_neighbor_search_handles_small_blocks_and_many_duplicates(spark, count):
    paths = np.random.default_rng(0).standard_normal((count, 12)).cumsum(axis=1)
    paths[: count // 3] = paths[0]
    scaled = (paths - paths.mean(axis=1, keepdims=True)) / paths.std(
        axis=1, keepdims=True
    )
    profiles = table(
        spark, "panel_id bigint, profile array<double>", list(enumerate(scaled))
    )
    actual = to_pandas(neighbors.find_nearest_panels(profiles, block_profiles=128))
    assert_neighbor_recall(actual, pd.DataFrame(scaled))


def test_medians_are_exact_within_and_across_bins(spark):
    rng = random.Random(4)
    groups = [
        [
            rng.choice([-1e9, -1.0, 0.0, 1.0, 1 + rng.random() * 1e-5, 7.5])
            for _ in range(n)
        ]
        for n in [*range(1, 30), 500, 501]
    ]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    counts = table(spark, "key int, value double", rows).groupBy("key", "value").count()
    medians = collect_sorted_rows(
        compute_exact_medians(counts, ["key"]), "key", "median_value"
    )
    assert medians == [(key, np.median(values)) for key, values in enumerate(groups)]


def test_family_results_match_reference_with_small_blocks(spark, sample_dir):
    moves = compute_monthly_moves(read_observations(spark, sample_dir), ["IG_OAS"])
    members = families.get_family_members(
        moves, read_input(spark, sample_dir, "panels")
    )
    assert_tables_equal(
        families.compute_correlations(members, block_panels=2).toArrow(),
        run_duckdb_query(sample_dir, market_queries.FAMILY_CORRELATIONS_SQL),
    )
    assert_tables_equal(
        families.find_comovement_groups(members, block_panels=2).toArrow(),
        run_duckdb_query(sample_dir, market_queries.COMOVEMENT_GROUPS_SQL),
    )


def test_correlations_are_numerically_stable_under_steep_trend(spark):
    noise = np.random.default_rng(1).normal(0, 1e-6, (2, 24))
    moves = [noise[0] + 100, noise[1], np.full(24, 100.1), np.zeros(24)]
    rows = [(n, 1, list(range(24)), values.tolist()) for n, values in enumerate(moves)]
    schema = "panel_id bigint, family_id bigint, dates array<int>, values array<double>"
    actual = families.compute_correlations(spark.createDataFrame(rows, schema))
    expected = [np.corrcoef(moves[0] - 100, moves[1])[0, 1], *[None] * 5]
    assert [row[-1] for row in collect_sorted_rows(actual)] == pytest.approx(expected)


def test_connected_components_resolve_long_shuffled_chains_to_min_node(spark):
    chains = [random.Random(n).sample(range(n, n + 60), 60) for n in (-30, 100)]
    edges = [(max(pair), min(pair)) for chain in chains for pair in pairwise(chain)]
    roots = find_connected_components(table(spark, "node bigint, parent bigint", edges))
    assert collect_sorted_rows(roots) == [
        (n, min(chain)) for chain in chains for n in sorted(chain)[1:]
    ]
