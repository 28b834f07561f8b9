"""Validate models against brute-force solutions, synthetic ground truth and held-out data."""

from collections import defaultdict
from datetime import date
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, trunc

from macroloom.models import filters
from macroloom.models.clusters import cluster_economies
from macroloom.models.nowcast import nowcast_inflation
from macroloom.models.peers import find_nearest_peers
from macroloom.models.policy_moves import classify_moves
from macroloom.models.profiles import Profiles, build_inflation_profiles
from macroloom.models.regimes import detect_inflation_regimes
from macroloom.models.shocks import shock_responses
from macroloom.queries import models
from macroloom.sinks.store import Store
from macroloom.sources.tables import load
from tests.support import (
    assert_same_rows,
    run_reference_query,
    collect_ordered_column,
    make_input_df,
    month,
    make_monthly_observations,
    rows,
    settings,
)

START = date(2022, 1, 1)


def compute_exact_profiles(data_dir):
    """Return economy IDs in ascending order and a matrix with one profile per row."""
    histories = defaultdict(lambda: np.full(36, np.nan))
    for economy, period, _, cpi in rows(
        run_reference_query("inflation_months", data_dir)
    ):
        if 2022 <= period.year <= 2024:
            histories[economy][(period.year - 2022) * 12 + period.month - 1] = cpi
    ids = [
        economy
        for economy, values in histories.items()
        if np.isfinite(values).sum() >= 24 and np.nanmin(values) < np.nanmax(values)
    ]
    centred = np.nan_to_num([histories[e] - np.nanmean(histories[e]) for e in ids])
    return ids, centred / np.linalg.norm(centred, axis=1, keepdims=True)


def make_profiles(spark, vectors):
    table = pa.table({"economy_id": range(len(vectors)), "profile": list(vectors)})
    return Profiles(spark.createDataFrame(table), START, 36)


@pytest.fixture
def store(store, monkeypatch):
    """Patch `Store.scratch` to return the test store so tests can inspect what queries write."""
    monkeypatch.setattr(Store, "scratch", lambda spark: store)
    return store


def test_trend_solves_the_penalised_least_squares_problem(spark, data_dir):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        result = rows(models.trend_cycle_split(spark, data_dir))
    assert len(result) == run_reference_query("series_months", data_dir).num_rows
    for _, history in groupby(result, key=lambda row: row[0]):
        value, trend, cycle = np.array([row[2:] for row in history]).T
        second_diff = np.diff(np.eye(len(value)), n=2, axis=0)
        expected = np.linalg.solve(
            np.eye(len(value)) + 129_600 * second_diff.T @ second_diff, value
        )
        np.testing.assert_allclose(
            trend, expected, rtol=0, atol=1e-7 * np.abs(value).max()
        )
        np.testing.assert_allclose(cycle, value - trend)


def test_short_and_linear_series_have_zero_cycle(spark):
    histories = [[5], [5, -1], [1, 2, 3], range(600)]
    points = [
        point
        for series_id, values in enumerate(histories)
        for point in make_monthly_observations(values, 1970, series_id=series_id)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        cycles = rows(
            filters.decompose_trend_cycle(make_input_df(spark, "observations", points)),
            "cycle",
        )
    assert cycles == [(0,)] * 606


def test_common_factor_is_the_first_singular_vector(spark, store, data_dir):
    ids, vectors = compute_exact_profiles(data_dir)
    factor = np.linalg.svd(vectors).Vh[0]
    factor *= np.sign((vectors @ factor).sum())
    actual_ids, _, loadings = zip(
        *rows(models.inflation_common_factor(spark, data_dir))
    )
    assert list(actual_ids) == ids
    np.testing.assert_allclose(loadings, vectors @ factor, atol=1e-8)
    periods, saved_factor = zip(
        *rows(spark.read.parquet(store.path("models/common_factor")))
    )
    assert list(periods) == [month(offset, 2022) for offset in range(36)]
    np.testing.assert_allclose(saved_factor, factor, atol=1e-8)


def test_economies_are_assigned_to_nearest_centroid(spark, store, data_dir):
    ids, vectors = compute_exact_profiles(data_dir)
    result = rows(models.economy_clusters(spark, data_dir))
    actual_ids, clusters, distances = map(np.array, zip(*result))
    assert list(actual_ids) == ids
    assert list(dict.fromkeys(clusters)) == [1, 2, 3, 4]
    centroids = np.array(
        [vectors[clusters == cluster].mean(axis=0) for cluster in (1, 2, 3, 4)]
    )
    min_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2).min(axis=1)
    np.testing.assert_allclose(distances, min_distances, atol=1e-7)
    centroids_df = spark.read.parquet(store.path("models/cluster_centres"))
    np.testing.assert_allclose(
        collect_ordered_column(centroids_df, "cluster", "centre"), centroids, atol=1e-9
    )


def test_clustering_and_peer_search_handle_few_distinct_profiles(spark, store):
    histories = {
        5: [n % 3 for n in range(36)],
        6: [n % 5 for n in range(36)],
        7: [0.3 + 0.7 * (n % 3) for n in range(36)],
        8: [0.1] * 36,
        9: list(range(23)),
    }
    points = [
        p
        for e, values in histories.items()
        for p in make_monthly_observations(values, 2022, economy_id=e)
    ]
    profiles = build_inflation_profiles(
        make_input_df(spark, "observations", points), START
    )
    assert rows(cluster_economies(profiles, store), "economy_id", "cluster") == [
        (5, 1),
        (6, 2),
        (7, 1),
    ]
    assert [peer for _, _, peer, _ in rows(find_nearest_peers(profiles))] == [
        7,
        6,
        5,
        7,
        5,
        6,
    ]


def assert_peers_near_optimal(peers_df, ids, vectors):
    similarity = vectors @ vectors.T
    np.fill_diagonal(similarity, -np.inf)
    economy, rank, peer, scores = map(np.array, zip(*rows(peers_df)))
    assert list(zip(economy, rank)) == [
        (e, r) for e in ids for r in range(1, min(6, len(ids)))
    ]
    assert len(set(zip(economy, peer))) == len(peer)
    economy_idx = np.searchsorted(ids, economy)
    np.testing.assert_allclose(
        scores, similarity[economy_idx, np.searchsorted(ids, peer)], atol=1e-9
    )
    optimal_scores = -np.sort(-similarity, axis=1)
    assert np.mean(scores >= optimal_scores[economy_idx, rank - 1] - 0.05) >= 0.95


def test_peers_approximate_exact_nearest_neighbours(spark, data_dir):
    assert_peers_near_optimal(
        models.inflation_peers(spark, data_dir), *compute_exact_profiles(data_dir)
    )


def test_peer_search_handles_large_input_with_duplicate_profiles(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 36)) / np.arange(1, 37) ** 0.5
    vectors[::3] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    peers_df = find_nearest_peers(make_profiles(spark, vectors), block_size=128)
    assert_peers_near_optimal(peers_df, range(3000), vectors)


def test_nowcast_covers_holdout_set_and_beats_naive_baseline(spark, store, sample_dir):
    result_df = models.inflation_nowcast(spark, sample_dir)
    cpi = {
        (e, n): (p, x)
        for e, p, n, x in rows(run_reference_query("inflation_months", sample_dir))
    }
    observed_keys = {
        row[:3] for row in rows(run_reference_query("resample_mean", sample_dir))
    }
    assert rows(result_df, "economy_id", "period", "actual", "naive") == [
        (economy, period, actual, cpi[economy, n - 1][1])
        for (economy, n), (period, actual) in cpi.items()
        if period.year >= 2024
        and (economy, n - 1) in cpi
        and (economy, period, "cpi_mid") in observed_keys
    ]
    actual, naive, predicted = np.array(
        rows(result_df, "actual", "naive", "predicted")
    ).T
    errors = np.abs(predicted - actual).mean(), np.abs(naive - actual).mean()
    assert errors[0] <= 0.6 * errors[1]
    report_df = spark.read.parquet(store.path("reports/nowcast_errors"))
    assert rows(report_df, "model_mae", "naive_mae") == [pytest.approx(errors)]


def test_policy_move_classifier_meets_macro_recall_threshold(spark, store, sample_dir):
    result_df = models.policy_move_classifier(spark, sample_dir)
    assert rows(result_df, "economy_id", "meeting_date", "actual") == [
        (
            economy,
            meeting_date,
            "hold" if rate == prev_rate else "raise" if rate > prev_rate else "cut",
        )
        for economy, meeting_date, rate, prev_rate in rows(
            run_reference_query("policy_meetings", sample_dir)
        )
        if meeting_date.year >= 2023 and prev_rate is not None
    ]
    actual, predicted = np.array(rows(result_df, "actual", "predicted")).T
    recalls = [
        np.mean(predicted[actual == move] == move) for move in ("cut", "hold", "raise")
    ]
    assert np.mean(recalls) >= 0.65
    report_df = spark.read.parquet(store.path("reports/policy_move_recall"))
    assert [recall for _, _, recall in rows(report_df)] == pytest.approx(recalls)


@pytest.mark.parametrize(
    "learner, day", [(nowcast_inflation, "period"), (classify_moves, "meeting_date")]
)
def test_predictions_have_no_lookahead_leakage(spark, store, sample_dir, learner, day):
    observations_df = load(spark, sample_dir, "observations")
    start = date(2024, 3, 1)
    is_future_data = (col("obs_date") >= date(2024, 4, 1)) | (
        (col("obs_date") >= start) & col("indicator").isin("cpi", "policy_rate")
    )
    perturbed_df = observations_df.withColumn(
        "value", col("value") + 7 * is_future_data.cast("int")
    )

    def get_first_predictions(df):
        march_df = learner(df, store, start).where(trunc(day, "month") == start)
        return dict(rows(march_df.groupBy("economy_id").agg(min_by("predicted", day))))

    expected = get_first_predictions(observations_df)
    assert len(expected) > 10
    assert get_first_predictions(perturbed_df) == pytest.approx(expected)


def test_models_handle_extreme_inputs_and_empty_training_set(spark, store, odd_dir):
    observations_df = load(spark, odd_dir, "observations")
    for start in (date(2020, 1, 1), date(1800, 1, 1)):
        estimates = rows(nowcast_inflation(observations_df, store, start), "predicted")
        assert estimates and np.isfinite(np.array(estimates, float)).all()
        moves = rows(classify_moves(observations_df, store, start), "predicted")
        assert moves and set(moves) <= {("cut",), ("hold",), ("raise",)}


def test_regimes_detect_injected_turbulence_but_none_in_stable_or_short_series(spark):
    noise = np.random.default_rng(2).standard_normal((2, 144))
    volatile = (
        0.3 + noise[0] * np.repeat([0.1, 1.0, 0.1], 48) + np.repeat([0, 1.0, 0], 48)
    )
    histories = {
        1: volatile,
        2: 0.3 + 0.1 * noise[1],
        3: [0.2] * 60,
        4: [0, 99999999.9999],
        5: [1],
    }
    points = [
        p
        for e, x in histories.items()
        for p in make_monthly_observations(x, 2012, economy_id=e)
    ]
    surveys = [
        {"survey_date": month(offset, 2012), "median": 3.66} for offset in range(144)
    ]
    observations_df = make_input_df(spark, "observations", points)
    episodes = sorted(
        detect_inflation_regimes(
            observations_df, make_input_df(spark, "forecasts", surveys)
        ).collect()
    )
    assert [(episode.economy_id, episode.regime) for episode in episodes] == [
        (1, "calm"),
        (1, "turbulent"),
        (1, "calm"),
        (2, "calm"),
        (3, "calm"),
        (4, "undetermined"),
        (5, "undetermined"),
    ]
    turbulent_episode = episodes[1]
    assert abs(turbulent_episode.start_period - month(48, 2012)).days <= 62
    assert abs(turbulent_episode.end_period - month(95, 2012)).days <= 62
    assert (
        turbulent_episode.turbulent_survey_mae > 3 * turbulent_episode.calm_survey_mae
    )


def test_regimes_are_stable_across_series_lengths(spark):
    noise = 0.05 * np.random.default_rng(3).standard_normal(96)
    volatile = 0.3 + noise[:36] * np.repeat([1, 15, 1], 12)
    seasonal = 0.3 + noise + np.tile([2, -2, 2, 0, 0, 0, 0, 0, 0, 0, 0, 0], 8)
    with_outlier = np.where(np.arange(96) == 40, 30, 0.3 + noise)
    histories = {n: volatile[:n] for n in (30, 35, 36)} | {
        n: seasonal[:n] for n in (48, 95, 96)
    }
    points = [
        point
        for economy, values in (histories | {1: with_outlier}).items()
        for point in make_monthly_observations(values, 2012, economy_id=economy)
    ]
    episodes_df = detect_inflation_regimes(
        make_input_df(spark, "observations", points),
        make_input_df(spark, "forecasts", []),
    )
    turbulent_months = dict(
        rows(episodes_df.where("regime <> 'calm'"), "economy_id", "n_months")
    )
    assert turbulent_months.keys() == {30, 35, 36} and all(
        10 <= n <= 13 for n in turbulent_months.values()
    )


def test_shock_responses_use_large_shocks_and_tolerate_decimal_point_errors(spark):
    rng, points = np.random.default_rng(6), []
    moves = rng.choice([-0.25, 0, 0, 0.25], 120)
    noise = np.cumsum(rng.normal(0, 0.05, 120))
    for economy, shock, error in ((1, 0, 0), (2, 3, 0), (3, 0, 90)):
        rate = 10 + np.cumsum(np.where(np.arange(120) == 60, shock, moves))
        recorded_rate = rate + error * (np.arange(120) == 60)
        points += make_monthly_observations(
            recorded_rate, 2012, economy_id=economy, indicator="policy_rate"
        )
        points += make_monthly_observations(
            0.6 * rate + noise, 2012, economy_id=economy, indicator="spread"
        )
    result_df = shock_responses(
        make_input_df(spark, "observations", points), max_horizon=0
    )
    baseline, shocked, mistyped = sorted(
        result_df.where("variable = 'spread'").collect()
    )
    assert baseline.n_months == shocked.n_months == mistyped.n_months == 119
    assert shocked.std_error < 0.9 * baseline.std_error
    assert [x.response for x in (baseline, shocked, mistyped)] == pytest.approx(
        [0.6] * 3, abs=0.06
    )


def test_nowcast_scales_linearly_with_inputs(spark, store, sample_dir):
    observations_df = load(spark, sample_dir, "observations")
    start = date(2024, 1, 1)
    prices_df = observations_df.where(
        "abs(value) < 3 and indicator in ('cpi', 'cpi_mid', 'gpi')"
    )
    expected_df = nowcast_inflation(prices_df, store, start).withColumn(
        "predicted", 30 * col("predicted")
    )
    scaled_df = nowcast_inflation(
        prices_df.withColumn("value", 30 * col("value")), store, start
    )
    columns = "economy_id", "period", "predicted"
    assert_same_rows(scaled_df.select(*columns), expected_df.select(*columns))


def test_peer_search_adds_tables_until_target_recall_on_random_vectors(spark):
    vectors = np.random.default_rng(2).standard_normal((2000, 36))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    peers_df = find_nearest_peers(make_profiles(spark, vectors), block_size=40)
    assert_peers_near_optimal(peers_df, range(2000), vectors)


def test_shock_responses_recover_known_pass_through_within_confidence_intervals(spark):
    rng, points = np.random.default_rng(4), []
    for economy in range(30):
        rate = 10 + np.cumsum(rng.choice([-0.5, 0, 0.5], 150))
        spread = 0.6 * np.pad(rate, (3, 0), "edge")[:150] + np.cumsum(
            rng.normal(0, 0.05, 150)
        )
        spread[70] = 99999999.9999
        points += make_monthly_observations(
            rate, 2012, economy_id=economy, indicator="policy_rate"
        )
        points += make_monthly_observations(
            spread, 2012, economy_id=economy, indicator="spread"
        )
    points += make_monthly_observations(
        [5] * 150, 2012, economy_id=98, indicator="policy_rate"
    )
    points += make_monthly_observations(spread, 2012, economy_id=98, indicator="spread")
    points += make_monthly_observations([1], economy_id=99)
    result = shock_responses(make_input_df(spark, "observations", points)).toPandas()
    assert result.groupby("economy_id").size().to_dict() == dict.fromkeys(
        [*range(30), 98, 99], 100
    )
    reasons = result[result.variable == "spread"].groupby("economy_id").reason.unique()
    assert [list(reasons[n]) for n in (0, 98, 99)] == [
        [None],
        ["no_surprise"],
        ["no_policy_rate"],
    ]
    assert (result.reason.isna() == result.response.notna()).all()
    result = result[result.reason.isna()]
    assert set(result.economy_id) == set(range(30))
    assert set(result.variable) == {"spread"}
    mean_response = result.groupby("horizon").response.mean()
    np.testing.assert_allclose(
        mean_response[:7], [0, 0, 0, 0.6, 0.6, 0.6, 0.6], atol=0.06
    )
    short_horizons = result[result.horizon <= 6]
    expected = np.where(short_horizons.horizon >= 3, 0.6, 0)
    assert (
        0.8
        <= np.mean(
            (short_horizons.lower <= expected) & (expected <= short_horizons.upper)
        )
        <= 0.98
    )


def test_regimes_cover_all_months_and_response_bounds_are_finite(spark, data_dir):
    episodes_df = models.inflation_regimes(spark, data_dir)
    month_count = run_reference_query("inflation_months", data_dir).num_rows
    assert rows(episodes_df.agg(F.sum("n_months"))) == [(month_count,)]
    estimates_df = models.policy_shock_response(spark, data_dir).where("reason is null")
    bounds = np.array(rows(estimates_df, "lower", "upper"), float)
    assert len(bounds) > 100 and np.isfinite(bounds).all()
