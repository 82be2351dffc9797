"""Tests for models: scored rows, held-out accuracy and insufficient training data."""

from datetime import date
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import expr

from spreadloom.errors import NotConvergedError
from spreadloom.models import clusters, forecasts, linear, regimes
from spreadloom.models.storage import load_model
from spreadloom.operators.panel import align_series, build_filled_panel
from spreadloom.operators.resample import compute_monthly_closes
from spreadloom.plans import models, sql
from spreadloom.plans.common import read_observations
from spreadloom.series import RATING_BUCKETS
from tests.helpers import (
    assert_tables_equal,
    run_duckdb_query,
    query_reference_profiles,
    query_reference_panels,
    make_observations,
    to_pandas,
    collect_sorted_rows,
    table,
)


def area_under_curve(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def log_loss(probability, labels):
    return -np.log(np.where(labels, probability, 1 - probability)).mean()


def verify_against_sql(result_df, tables, reference_sql):
    """Check the non-model columns against reference SQL and return the result as pandas."""
    actual = result_df.toArrow()
    expected = run_duckdb_query(tables, f"{sql.OBSERVATIONS_CTE} {reference_sql}")
    assert_tables_equal(actual.select(expected.column_names), expected)
    assert np.isfinite(actual.drop_columns(expected.column_names).to_pandas()).all(
        axis=None
    )
    return actual.to_pandas()


def test_recession_probabilities_rank_held_out_months(spark, tables, sample_dir):
    predictions = verify_against_sql(
        models.recession_probability(spark, tables),
        tables,
        """, ends AS (
            SELECT *, date_trunc('month', obs_date)::DATE AS month_start FROM spreads
            QUALIFY obs_date = max(obs_date) OVER (PARTITION BY panel_id, month_start))
        SELECT a.panel_id, a.month_start, a.twos_tens, b.usrec > 0.5 AS label,
            CASE WHEN label IS NULL THEN 'unlabelled' WHEN year(a.month_start) < 2022 THEN 'train'
                ELSE 'test' END AS split
        FROM ends a LEFT JOIN ends b
            ON a.panel_id = b.panel_id AND b.month_start = a.month_start + INTERVAL 12 MONTH
        WHERE a.twos_tens IS NOT NULL""",
    )
    assert predictions.probability.between(0, 1, inclusive="neither").all()
    if tables == sample_dir:
        train, test = (
            predictions[predictions.split == s].astype({"label": bool})
            for s in ("train", "test")
        )
        assert log_loss(train.probability, train.label) < log_loss(
            train.label.mean(), train.label
        )
        baseline_auc = area_under_curve(-test.twos_tens, test.label)
        assert area_under_curve(test.probability, test.label) >= baseline_auc - 0.05


def test_nowcast_beats_forward_fill_baseline(spark, tables, sample_dir):
    predictions = verify_against_sql(
        models.baa_nowcast(spark, tables),
        tables,
        """, pairs AS (
            SELECT panel_id, obs_date, value AS actual, lag(value) OVER w AS carried,
                if(year(obs_date) < 2024, 'train', 'test') AS split, lag(obs_date) OVER w AS since
            FROM quotes WHERE series = 'BAA_YIELD'
            WINDOW w AS (PARTITION BY panel_id ORDER BY obs_date))
        SELECT * EXCLUDE since FROM pairs p WHERE 2 = (
            SELECT count(DISTINCT series) FROM quotes q
            WHERE q.panel_id = p.panel_id AND q.obs_date <= since
                AND series IN ('DGS10', 'IG_OAS'))""",
    )
    if tables == sample_dir:
        test = predictions[predictions.split == "test"]
        errors = abs(test[["estimate", "carried"]].sub(test.actual, axis=0)).median()
        assert errors.estimate <= 0.7 * errors.carried


def test_forecast_interval_coverage_is_about_80_percent(spark, tables, sample_dir):
    predictions = verify_against_sql(
        models.spread_forecast(spark, tables),
        tables,
        """SELECT a.panel_id, a.month_start, a.close_value, b.close_value AS actual,
            CASE WHEN actual IS NULL THEN 'unlabelled' WHEN year(a.month_start) < 2024 THEN 'train'
                ELSE 'test' END AS split
        FROM closes a LEFT JOIN closes b ON a.panel_id = b.panel_id AND a.series = b.series
            AND b.month_start = a.month_start + INTERVAL 1 MONTH
        WHERE a.series = 'HY_OAS'""",
    )
    assert predictions.forecast.between(
        predictions.lower_bound, predictions.upper_bound
    ).all()
    if tables == sample_dir:
        test = predictions[predictions.split == "test"]
        errors = abs(
            test[["forecast", "close_value"]].sub(test.actual, axis=0)
        ).median()
        assert (
            0.7 <= test.actual.between(test.lower_bound, test.upper_bound).mean() <= 0.9
        )
        assert errors.forecast <= 1.1 * errors.close_value


FORECASTS = {
    "recession": lambda ws, obs: forecasts.recession_probability(
        ws, build_filled_panel(obs)
    ),
    "baa_nowcast": lambda ws, obs: forecasts.baa_nowcast(ws, align_series(obs)),
    "spread_forecast": lambda ws, obs: forecasts.spread_forecast(
        ws, compute_monthly_closes(obs, ["HY_OAS"])
    ),
}


@pytest.mark.parametrize("name", FORECASTS)
def test_held_out_rows_do_not_leak_into_saved_model(spark, workspace, odd_dir, name):
    observations = read_observations(spark, odd_dir)
    FORECASTS[name](workspace, observations)
    full_data_model = load_model(workspace, name)
    masked_df = observations.withColumn(
        "value", expr("if(obs_date < '2024-02-01', value, NULL)")
    )
    FORECASTS[name](workspace, masked_df)
    assert load_model(workspace, name) == pytest.approx(full_data_model, rel=1e-6)


@pytest.mark.parametrize(
    ("name", "column", "neutral"),
    [
        ("recession", "probability", 0.5),
        ("baa_nowcast", "estimate", 5),
        ("spread_forecast", "forecast", 3),
    ],
)
def test_model_predicts_neutral_value_without_training_rows(
    spark, workspace, name, column, neutral
):
    recent_df = make_observations(
        spark, DGS10=[2], DGS2=[1], IG_OAS=[1], HY_OAS=[3], BAA_YIELD=[5, 6]
    )
    assert collect_sorted_rows(FORECASTS[name](workspace, recent_df), column) == [
        (neutral,)
    ]


def test_ladder_factors_diagonalise_each_market_covariance(spark, tables):
    changes = query_reference_panels(tables, "FROM moves JOIN panels USING (panel_id)")
    vectors = changes.set_index(
        ["market", "panel_id", "month_start", "series"]
    ).step.unstack()
    by_market = vectors[list(RATING_BUCKETS)].dropna().clip(-1, 1).groupby("market")
    actual = to_pandas(models.ladder_factors(spark, tables)).sort_values("component")
    assert (
        set(actual.market)
        == {market for market, samples in by_market if len(samples) >= 24}
        != set()
    )
    for market, factors in actual.groupby("market"):
        samples, loadings = by_market.get_group(market), np.stack(factors.loadings)
        assert list(factors.component) == [1, 2, 3, 4] and set(factors.n_vectors) == {
            len(samples)
        }
        assert factors.variance.is_monotonic_decreasing
        np.testing.assert_allclose(loadings @ loadings.T, np.eye(4), atol=1e-12)
        rotated_cov = loadings @ np.cov(samples.T, ddof=0) @ loadings.T
        np.testing.assert_allclose(rotated_cov, np.diag(factors.variance), atol=1e-9)


def test_panels_are_assigned_to_nearest_centroid(spark, tables):
    profiles = query_reference_profiles(tables)
    actual = to_pandas(models.panel_clusters(spark, tables)).sort_values("panel_id")
    assert list(actual.panel_id) == list(profiles.index)
    assert (
        actual.cluster_id == actual.groupby("cluster_id").panel_id.transform("min")
    ).all()
    centroids = profiles.groupby(actual.cluster_id.to_numpy()).mean()
    assert len(centroids) == min(5, len(profiles.round(9).drop_duplicates()))
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(actual)), centroids.index.get_indexer(actual.cluster_id)
    ]
    np.testing.assert_allclose(actual.distance, assigned_distances, atol=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 0.01).mean() >= 0.99


@pytest.mark.parametrize("shapes", [0, 1, 3, 6])
def test_imbalanced_profiles_produce_no_empty_clusters(spark, workspace, shapes):
    distinct_profiles = [[10.0**-i] * 12 for i in range(shapes)]
    rows = list(enumerate(distinct_profiles + distinct_profiles[:1] * 200))
    profiles = table(spark, "panel_id bigint, profile array<double>", rows)
    assert clusters.cluster_panels(workspace, profiles).count() == len(rows)
    assert workspace.table("models/cluster_centres").read().count() == min(shapes, 5)


def test_regime_model_recovers_true_parameters(spark):
    rng, sequences = np.random.default_rng(0), []
    for length in [1, 2, *range(50, 250)]:
        states = [rng.random() < 0.3]
        while len(states) < length:
            states.append(rng.random() < (0.9 if states[-1] else 0.03))
        sequences.append((np.where(states, 0.5, -0.1) + rng.normal(0, 0.15, length),))
    model = regimes.fit(table(spark, "values array<double>", sequences))
    assert model._replace(start_stressed=0.3) == pytest.approx(
        regimes.RegimeModel(-0.1, 0.5, 0.15, 0.3, 0.03, 0.1), abs=0.01
    )


def test_hidden_regimes_detect_recessions_without_labels(spark, tables, sample_dir):
    predictions = verify_against_sql(
        models.hidden_stress_regimes(spark, tables),
        tables,
        """SELECT DISTINCT panel_id, month_start FROM closes
        WHERE series IN ('IG_OAS', 'HY_OAS') AND close_value > 0""",
    )
    assert predictions.probability.between(0, 1).all()
    if tables == sample_dir:
        labelled = predictions.merge(
            query_reference_panels(tables, "FROM closes WHERE series = 'USREC'")
        )
        assert (
            area_under_curve(labelled.probability, labelled.close_value > 0.5) >= 0.75
        )


def test_regime_and_cluster_fits_raise_when_not_converged(spark, workspace):
    values = np.random.default_rng(0).normal(0, 0.4, (60, 12))
    with pytest.raises(NotConvergedError):
        regimes.fit(
            table(spark, "values array<double>", [(row,) for row in values]),
            max_passes=2,
        )
    profiles = table(
        spark, "panel_id bigint, profile array<double>", list(enumerate(values))
    )
    with pytest.raises(NotConvergedError):
        clusters.cluster_panels(workspace, profiles, max_passes=1)


def test_published_stress_is_not_clipped(spark):
    spreads = {date(2024, month, 1): value for month, value in enumerate([1, 1, 20], 1)}
    stress = regimes.compute_monthly_stress(
        compute_monthly_closes(make_observations(spark, HY_OAS=spreads), ["HY_OAS"])
    )
    assert collect_sorted_rows(stress, "stress")[-1] == pytest.approx((np.log(20),))


def test_nowcast_uses_all_training_rows_and_is_robust_to_outliers(spark, workspace):
    months = [date(2010 + n // 12, n % 12 + 1, 1) for n in range(120)]
    yields = np.random.default_rng(0).normal(0, 0.3, len(months)).cumsum()
    # Inject outliers: two of the Treasury yields are 100 points too high.
    series = {
        "BAA_YIELD": yields + 2,
        "DGS10": yields + 100 * np.isin(range(120), [30, 70]),
    }
    dated_series = {name: dict(zip(months, values)) for name, values in series.items()}
    with mock.patch.object(
        linear, "fit_least_squares", wraps=linear.fit_least_squares
    ) as fit_spy:
        forecasts.baa_nowcast(
            workspace,
            align_series(
                make_observations(spark, IG_OAS={months[0]: 1}, **dated_series)
            ),
        )
    train_df, *_, weight = fit_spy.call_args.args
    assert train_df.where(weight > 0).count() == len(months) - 1
    assert load_model(workspace, "baa_nowcast")["dgs10_move"] == pytest.approx(
        1, abs=0.01
    )


def test_logistic_fit_raises_when_not_converged(spark):
    train_df = spark.range(200).selectExpr(
        "id / 50 AS x", "id + id % 7 * 20 > 150 AS label"
    )
    with pytest.raises(NotConvergedError):
        linear.fit_logistic(train_df, ["x"], "label", max_passes=2)
