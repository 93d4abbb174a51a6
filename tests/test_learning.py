"""Tests that validate fitted models against holdout data, exact solutions and injected patterns."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from playtally.learning import (
    anomalies,
    clusters,
    forecasts,
    queries,
    recommendations,
    uplift,
)
from playtally.learning.difficulty import RIDGE_PENALTY
from playtally.learning.features import HORIZON_DAYS
from playtally.models.staging import read_staged
from tests.helpers import (
    timestamp_at,
    day,
    make_event,
    make_df,
    make_purchase,
    collect_dicts,
    run_sql,
    make_staged_df,
    collect_tuples,
)


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("name", ["churn", "purchase"])
def test_classifier_beats_baseline_on_holdout(spark, medium_dir, tmp_path, name):
    forecast = forecasts.FORECASTS[name]
    scored_pdf = forecasts.backtest(
        forecast, read_staged(spark, medium_dir), str(tmp_path)
    ).toPandas()
    predicted = scored_pdf[forecast.prediction]
    actual = scored_pdf[forecast.outcome]
    auc = area_under_roc(predicted, actual)
    assert predicted.between(0, 1).all()
    assert auc > area_under_roc(scored_pdf[forecast.baseline], actual)
    assert ((predicted - actual) ** 2).mean() < actual.var(ddof=0)
    metrics = dict(
        collect_tuples(spark.read.parquet(f"{tmp_path}/quality"), "measure", "model")
    )
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_spend_prediction_beats_baselines_on_holdout(spark, medium_dir):
    log_spend = np.log1p(
        queries.spend_prediction(spark, medium_dir).drop("user_id").toPandas()
    )
    mse = log_spend.sub(log_spend.actual_spend_usd, axis=0).pow(2).mean()
    assert (log_spend.predicted_spend_usd >= 0).all()
    assert mse.predicted_spend_usd < mse.recent_spend_usd
    assert mse.predicted_spend_usd < log_spend.actual_spend_usd.var(ddof=0)


def test_forecast_has_no_future_leakage_and_saved_model_reproduces_it(
    spark, odd_dir, tmp_path
):
    events_df = read_staged(spark, odd_dir)
    cutoff = day(30 - HORIZON_DAYS)
    out_dir = str(tmp_path)
    altered_holdout_df = events_df.where(
        (col("event_date") <= cutoff) | (col("user_id") == "guest")
    )

    def collect_probabilities(scored_df):
        return dict(collect_tuples(scored_df, "user_id", "churn_probability"))

    probabilities = collect_probabilities(
        forecasts.backtest(forecasts.CHURN, events_df, out_dir)
    )
    assert len(set(probabilities.values())) > 1
    expected = pytest.approx(probabilities, abs=2e-6)
    assert (
        collect_probabilities(
            forecasts.backtest(forecasts.CHURN, altered_holdout_df, out_dir)
        )
        == expected
    )
    assert (
        collect_probabilities(
            forecasts.predict(forecasts.CHURN, events_df, out_dir, cutoff)
        )
        == expected
    )


@pytest.fixture(params=["odd_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assign_nearest_centroids(points, labels):
    """Return each point's nearest centroid index and the within-cluster sum of squares of `labels`."""
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    cluster_indices = np.unique(labels, return_inverse=True)[1]
    return (
        squared_distances.argmin(axis=1),
        squared_distances[np.arange(len(points)), cluster_indices].sum(),
    )


def test_clustering_cost_is_close_to_best_kmeans_restart(spark, data_dir):
    players_pdf = queries.player_clusters(spark, data_dir).toPandas()
    points = np.log1p(players_pdf[list(clusters.BEHAVIOUR_FEATURES)].to_numpy())
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    nearest, cost = assign_nearest_centroids(points, players_pdf.cluster_id.to_numpy())
    assert sorted(set(players_pdf.cluster_id)) == [0, 1, 2, 3]
    assert (nearest == players_pdf.cluster_id).mean() >= 0.95

    rng = np.random.default_rng(0)
    for _ in range(50):
        labels = (
            ((points[:, None] - rng.choice(points, 4)) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(30):
            labels, reference_cost = assign_nearest_centroids(points, labels)
        assert cost <= 1.2 * reference_cost


@pytest.mark.parametrize("kinds", [1, 4])
def test_few_distinct_player_profiles_get_separate_clusters(spark, kinds):
    events = [
        make_event(user=f"{profile}{suffix}", session=f"s{session_index}")
        for profile in range(kinds)
        for suffix in "ab"
        for session_index in range(profile + 1)
    ]
    behaviour_df = clusters.player_behaviour(make_staged_df(spark, events))
    assignments_df = clusters.assign_clusters(
        behaviour_df, clusters.fit_clusters(behaviour_df)
    )
    expected = [
        (f"{profile}{suffix}", profile) for profile in range(kinds) for suffix in "ab"
    ]
    assert collect_tuples(assignments_df, "user_id", "cluster_id") == expected


def test_difficulty_ratings_match_closed_form_ridge_regression(spark, data_dir):
    completions = run_sql(
        "SELECT level_number, user_id, attempt_number FROM game_events"
        " WHERE event_type = 'level_complete' AND event_timestamp IS NOT NULL",
        data_dir,
    ).drop_null()
    level_numbers, user_ids, attempts = (
        np.array(column.to_pylist()) for column in completions.columns
    )
    unique_levels = np.unique(level_numbers)
    design_matrix = np.hstack(
        [
            level_numbers[:, None] == unique_levels,
            user_ids[:, None] == np.unique(user_ids),
        ]
    ).astype(float)
    effects = np.linalg.solve(
        design_matrix.T @ design_matrix
        + RIDGE_PENALTY * np.eye(design_matrix.shape[1]),
        design_matrix.T @ (attempts - attempts.mean()),
    )
    ratings_df = queries.level_difficulty_rating(spark, data_dir)
    assert dict(
        collect_tuples(ratings_df, "level_number", "adjusted_attempts")
    ) == pytest.approx(
        dict(zip(unique_levels.tolist(), attempts.mean() + effects)), rel=1e-4
    )


def test_recommendations_exclude_owned_products_and_meet_popularity_baseline(
    spark, medium_dir, tmp_path
):
    sales = run_sql(
        "SELECT user_id, product_id, event_timestamp::DATE AS day"
        " FROM game_events JOIN product_catalog USING (product_id)"
        " WHERE event_type = 'purchase_made' AND day IS NOT NULL",
        medium_dir,
    ).to_pylist()
    cutoff = max(sale["day"] for sale in sales) - timedelta(days=HORIZON_DAYS)
    owned = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    for sale in sales:
        (owned if sale["day"] <= cutoff else holdout)[sale["user_id"]].add(
            sale["product_id"]
        )
    for row in collect_dicts(
        queries.product_recommendations(spark, medium_dir, str(tmp_path))
    ):
        recommended[row["user_id"]].add(row["product_id"])
    assert recommended.keys() == owned.keys()
    assert all(len(recommended[user] - owned[user]) == 5 for user in owned)

    buyer_counts = Counter(
        product for products in owned.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        user: [product for product in popular_products if product not in owned[user]][
            :5
        ]
        for user in owned
    }
    hits = sum(not holdout[user].isdisjoint(recommended[user]) for user in owned)
    assert hits >= sum(not holdout[user].isdisjoint(baseline[user]) for user in owned)
    assert spark.read.parquet(f"{tmp_path}/quality").first().hits == hits


def test_recommendations_rank_by_co_purchases_until_catalog_is_exhausted(
    spark, tmp_path
):
    baskets = {
        "a": "rz",
        "b": "rz",
        "c": "p",
        "d": "p",
        "e": "p",
        "asks": "r",
        "has all": "prxz",
    }
    events = [
        make_purchase(1.0, user=user, product_id=product)
        for user in baskets
        for product in baskets[user]
    ]
    events.append(
        make_purchase(1.0, timestamp_at(HORIZON_DAYS), user="too late", product_id="x")
    )
    catalog_df = make_df(
        spark, [{"product_id": product} for product in "prxz"], {"product_id": "string"}
    )
    recommendations_df = recommendations.backtest(
        make_staged_df(spark, events), catalog_df, str(tmp_path)
    )
    recommended = defaultdict(str)
    for user, _, product in collect_tuples(
        recommendations_df, "user_id", "list_rank", "product_id"
    ):
        recommended[user] += product
    assert (recommended["asks"], recommended["has all"], recommended["too late"]) == (
        "zpx",
        "",
        "",
    )


def test_injected_bot_and_cheater_sessions_get_highest_anomaly_scores(spark):
    rng = random.Random(4)

    def make_level_complete(session, second, score):
        return make_event(
            "level_complete", timestamp_at(0, second), session=session, score=score
        )

    events = [
        *(
            make_level_complete(
                f"s{n % 200}", rng.randrange(900), rng.randrange(500, 2000)
            )
            for n in range(800)
        ),
        *(make_level_complete("bot", n // 20, 1000) for n in range(400)),
        make_level_complete("cheat", 0, 2**31 - 1),
        make_event(session="bare"),
    ]
    scores_df = anomalies.session_anomaly_scores(make_staged_df(spark, events))
    assert scores_df.where("anomaly_score >= 0").count() == 203
    assert collect_tuples(
        scores_df.where("is_outlier"), "session_id", "main_signal"
    ) == [
        ("bot", "events_per_minute"),
        ("cheat", "best_score"),
    ]


def test_uplift_recovers_simulated_treatment_effect_per_segment(spark, tmp_path):
    rng = random.Random(5)
    conversion_rates = {"whale": (0.3, 0.7), "casual": (0.4, 0.2)}
    events = [make_event(time=timestamp_at(HORIZON_DAYS), user="newcomer")]
    for i in range(2400):
        segment = rng.choice(list(conversion_rates))
        treated = rng.randrange(2)
        player_attrs = {
            "segment_id": segment,
            "ab_test_group": ("control", "treatment")[treated],
        }
        events.append(make_event(user=f"u{i}", **player_attrs))
        if rng.random() < conversion_rates[segment][treated]:
            events.append(
                make_purchase(1.0, timestamp_at(1), user=f"u{i}", **player_attrs)
            )
    scored_pdf = uplift.treatment_uplift(
        make_staged_df(spark, events), str(tmp_path)
    ).toPandas()
    by_segment = scored_pdf.groupby("segment_id")
    assert dict(by_segment.uplift.mean()) == pytest.approx(
        {"whale": 0.4, "casual": -0.2}, abs=0.07
    )
    assert dict(by_segment.should_treat.mean()) == {"whale": 1, "casual": 0}
    assert list(scored_pdf[scored_pdf.converted.isna()].user_id) == ["newcomer"]
