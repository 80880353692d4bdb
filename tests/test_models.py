"""Test model holdout accuracy on recorded events and recovery of known effects in synthetic data."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from aisleflow.functions.clock import timestamp_literal
from aisleflow.learning import (
    anomalies,
    elasticity,
    forecast,
    propensity,
    queries,
    recommender,
)
from aisleflow.learning.queries import EVENT_CUTOFF
from aisleflow.learning.segments import FEATURE_COLUMNS
from aisleflow.schema import REVENUE_ARCHIVE
from aisleflow.warehouse.inputs import read_staged_events
from tests.support import (
    START,
    ask,
    assert_same_rows,
    at,
    event,
    collect_sorted_rows,
    make_staged_df,
    make_df,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def recording(request, data_root) -> str:
    return str(data_root / request.param)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_session_purchase_scores_every_eligible_session(spark, dataset):
    result = queries.predict_session_purchase(spark, dataset).collect()
    expected_sql = """
        SELECT session_id, 'purchase' IN actions FROM sessions
        WHERE event_time >= '2025-03-31' AND len(actions) >= 3 AND 'purchase' NOT IN actions[:3]"""
    assert_same_rows([row[:2] for row in result], ask(dataset, expected_sql))
    assert all(0 < row.probability < 1 for row in result)


def test_session_purchase_meets_holdout_auc_and_calibration_thresholds(
    spark, recording
):
    result = queries.predict_session_purchase(spark, recording).toPandas()
    assert compute_roc_auc(result.purchased, result.probability) >= 0.6
    assert abs(result.probability.mean() - result.purchased.mean()) <= 0.05


def test_session_purchase_uses_only_first_three_events(spark, data_root):
    dataset = str(data_root / "sf0.01")
    events_df = read_staged_events(spark, dataset)
    later_event_ids = ask(
        dataset,
        "SELECT event_id FROM staged WHERE place > 3 AND event_time >= '2025-03-31'",
    )
    truncated_df = events_df.where(
        ~col("event_id").isin([event_id for (event_id,) in later_event_ids])
    )
    full_scores, truncated_scores = [
        collect_sorted_rows(
            propensity.score_purchase_propensity(df, EVENT_CUTOFF),
            "session_id",
            "probability",
        )
        for df in (events_df, truncated_df)
    ]
    assert_same_rows(truncated_scores, full_scores, tolerance=1e-6)


def test_next_action_returns_distribution_for_every_holdout_event(spark, dataset):
    result = queries.predict_next_action(spark, dataset).collect()
    expected_sql = f"""
        SELECT staged.event_id, CASE
            WHEN staged.place = len(actions) THEN 'drop'
            WHEN actions[staged.place + 1] IN {propensity.NEXT_ACTIONS[:5]}
                THEN actions[staged.place + 1]
            ELSE 'other' END
        FROM staged JOIN sessions USING (session_id) WHERE sessions.event_time >= '2025-03-31'"""
    assert_same_rows([row[:2] for row in result], ask(dataset, expected_sql))
    for row in result:
        assert len(row.probabilities) == 7 and min(row.probabilities) > 0
        assert sum(row.probabilities) == pytest.approx(1)


def test_next_action_log_loss_beats_class_prior_baseline(spark, recording):
    result = queries.predict_next_action(spark, recording).collect()
    class_counts = Counter(row.next_action for row in result)
    baseline_loss = -sum(
        math.log(class_counts[row.next_action] / len(result)) for row in result
    )
    classes = propensity.NEXT_ACTIONS
    log_loss = -sum(
        math.log(row.probabilities[classes.index(row.next_action)]) for row in result
    )
    assert log_loss <= 0.9 * baseline_loss


def test_user_return_scores_every_known_user(spark, dataset):
    result = queries.predict_user_return(spark, dataset).collect()
    expected_sql = """
        SELECT user_id, count(DISTINCT session_id) FILTER (event_time < '2025-03-31') AS past,
            bool_or(event_time >= '2025-03-31' AND event_time < '2025-04-07')
        FROM staged GROUP BY user_id HAVING past > 0"""
    assert_same_rows([row[:3] for row in result], ask(dataset, expected_sql))
    assert all(0 <= row.probability <= 1 for row in result)


def test_user_return_meets_auc_threshold_without_leakage(spark, recording):
    scores_df = queries.predict_user_return(spark, recording)
    scores_pdf = scores_df.toPandas()
    assert compute_roc_auc(scores_pdf.came_back, scores_pdf.probability) >= 0.7
    history_df = read_staged_events(spark, recording).where(
        col("event_time") < timestamp_literal(EVENT_CUTOFF)
    )
    history_scores_df = propensity.score_return_propensity(history_df, EVENT_CUTOFF)
    columns = ("user_id", "probability")
    assert_same_rows(
        collect_sorted_rows(history_scores_df, *columns),
        collect_sorted_rows(scores_df, *columns),
        tolerance=1e-6,
    )


def test_recommendations_match_brute_force_scoring(spark, dataset):
    expected_sql = f"""
        WITH training AS (
            SELECT *, list_position({list(recommender.ACTION_WEIGHTS)}, event_name) AS interest
            FROM staged WHERE event_time < '2025-03-31' AND product_id IS NOT NULL AND interest > 0
        ),
        met AS (SELECT user_id, product_id, max(interest) AS interest FROM training GROUP BY ALL),
        products AS (
            FROM (SELECT product_id, sum(interest) AS popularity FROM met GROUP BY ALL)
            JOIN (
                SELECT product_id, [last(category ORDER BY event_time, event_id)] AS shelf
                FROM training GROUP BY product_id
            ) USING (product_id)
        ),
        shelves AS (SELECT shelf, sum(popularity) AS total FROM products GROUP BY ALL),
        tastes AS (
            SELECT user_id, shelf, sum(interest) AS taste
            FROM met JOIN products USING (product_id) GROUP BY ALL
        ),
        scored AS (
            SELECT user_id, product_id, popularity
                * (coalesce(taste, 0) / total + 10 / (SELECT sum(interest) FROM met))
                / (activity + 10) AS score
            FROM (SELECT user_id, sum(interest) AS activity FROM met GROUP BY ALL)
            CROSS JOIN products JOIN shelves USING (shelf) LEFT JOIN tastes USING (user_id, shelf)
            ANTI JOIN met USING (user_id, product_id)
        )
        SELECT user_id,
            row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS n,
            product_id, score
        FROM scored QUALIFY n <= 10"""
    assert_same_rows(
        queries.recommend_products(spark, dataset), ask(dataset, expected_sql)
    )


def test_recommendations_beat_random_baseline(spark, recording):
    interactions_sql = """
        SELECT DISTINCT user_id, product_id, event_time < '2025-03-31' FROM staged
        WHERE product_id IS NOT NULL AND event_name IN ('view_item', 'add_to_cart', 'purchase')"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for user, product, is_train in ask(recording, interactions_sql):
        (train if is_train else holdout)[user].add(product)
    catalogue = set().union(*train.values())
    expected_random_hits = 0.0
    for user, seen in train.items():
        unseen = catalogue - seen
        sample_size = min(10, len(unseen))
        miss_combinations = math.comb(len(unseen - holdout[user]), sample_size)
        expected_random_hits += 1 - miss_combinations / math.comb(
            len(unseen), sample_size
        )
    recommendations = queries.recommend_products(spark, recording).collect()
    users_with_hits = {
        row.user_id for row in recommendations if row.product_id in holdout[row.user_id]
    }
    assert len(users_with_hits) >= 2 * expected_random_hits


def test_segments_cover_every_user(spark, dataset):
    result = queries.segment_shoppers(spark, dataset).collect()
    expected_sql = """
        SELECT user_id, count(DISTINCT session_id), count_if(event_name = 'view_item'),
            count_if(event_name = 'add_to_cart'), count_if(event_name = 'purchase')
        FROM staged GROUP BY user_id"""
    assert_same_rows([row[:5] for row in result], ask(dataset, expected_sql))
    assert len({row[1:] for row in result}) == len({row[1:5] for row in result})


def test_segments_have_low_within_cluster_variance(spark, recording):
    result = queries.segment_shoppers(spark, recording).toPandas()
    log_features = np.log1p(result[list(FEATURE_COLUMNS)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(result.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (
        squared_distances[result.index, result.segment].sum()
        <= 0.35 * (scaled_features**2).sum().sum()
    )


def test_forecast_covers_every_hour_of_the_week(spark, dataset):
    result = queries.forecast_hourly_revenue(spark, dataset).collect()
    expected_sql = """
        SELECT hour, coalesce(sum(cents), 0) / 100
        FROM range(TIMESTAMP '2025-01-27', TIMESTAMP '2025-02-03', INTERVAL 1 HOUR) AS hours (hour)
        LEFT JOIN (
            SELECT date_trunc('hour', window_start) AS hour,
                max(if(isfinite(total_revenue), round(total_revenue::DOUBLE * 100), 0)) AS cents
            FROM revenue_archive WHERE user_id IS NOT NULL GROUP BY window_start, user_id
        ) USING (hour) GROUP BY hour"""
    assert_same_rows([row[:2] for row in result], ask(dataset, expected_sql))
    assert all(0 <= row.forecast_revenue < math.inf for row in result)


def test_forecast_beats_trailing_mean_baseline(spark, data_root):
    dataset = str(data_root / "sf0.1")
    result = queries.forecast_hourly_revenue(spark, dataset).toPandas()
    trailing_mean_sql = """
        SELECT sum(total) / (28 * 24) FROM (
            SELECT max(total_revenue) AS total FROM revenue_archive
            WHERE user_id IS NOT NULL
                AND window_start >= '2024-12-30' AND window_start < '2025-01-27'
            GROUP BY window_start, user_id)"""
    [(trailing_mean,)] = ask(dataset, trailing_mean_sql)
    mae = (result.actual_revenue - result.forecast_revenue).abs().mean()
    assert mae <= 0.85 * (result.actual_revenue - trailing_mean).abs().mean()


def test_forecast_recovers_seasonality_without_holdout_leakage(spark):
    def get_seasonal_revenue(hour: int) -> float:
        return (1 + hour % 24) * (2.0 if hour // 24 % 7 == 3 else 1.0)

    rows = [
        {
            "window_start": START + timedelta(hours=hour),
            "user_id": "u1",
            "total_revenue": get_seasonal_revenue(hour) if hour < 8 * 168 else 9999.0,
        }
        for hour in range(9 * 168)
    ]
    revenue_df = make_df(spark, REVENUE_ARCHIVE, rows)
    result = forecast.forecast_revenue(revenue_df, START + timedelta(weeks=8)).orderBy(
        "hour_start"
    )
    forecasts = [row.forecast_revenue for row in result.collect()]
    assert forecasts == pytest.approx(
        [get_seasonal_revenue(hour) for hour in range(168)], rel=0.02
    )


def test_embeddings_cover_products_with_minimum_views(spark, dataset):
    result = queries.learn_product_vectors(spark, dataset).collect()
    expected_sql = """
        SELECT product_id, count(*) AS views FROM staged
        WHERE event_name = 'view_item' AND product_id IS NOT NULL GROUP BY ALL HAVING views >= 5"""
    assert_same_rows([row[:2] for row in result], ask(dataset, expected_sql))
    for row in result:
        assert len(row.embedding) == 32 and np.linalg.norm(
            row.embedding
        ) == pytest.approx(1)


def test_consecutively_viewed_products_have_similar_embeddings(spark, recording):
    result = queries.learn_product_vectors(spark, recording).collect()
    embeddings = {row.product_id: np.array(row.embedding) for row in result}
    product_views_sql = """
        SELECT list(product_id ORDER BY place) FROM staged
        WHERE event_name = 'view_item' AND product_id IS NOT NULL GROUP BY session_id"""
    pair_session_counts = Counter(
        pair
        for (products,) in ask(recording, product_views_sql)
        for pair in {frozenset(pair) for pair in pairwise(products)}
        if len(pair & embeddings.keys()) == 2
    )
    neighbour_similarity = np.mean(
        [
            np.dot(*map(embeddings.get, pair))
            for pair, count in pair_session_counts.items()
            if count >= 2
        ]
    )
    matrix = np.array(list(embeddings.values()))
    baseline_similarity = (matrix @ matrix.T)[np.triu_indices(len(matrix), 1)].mean()
    assert neighbour_similarity >= baseline_similarity + 0.1


def test_every_session_has_finite_anomaly_score(spark, dataset):
    result = queries.score_unusual_sessions(spark, dataset).collect()
    expected = ask(dataset, "SELECT session_id, len(actions) FROM sessions")
    assert_same_rows([row[:2] for row in result], expected)
    assert all(0 <= row.score < math.inf for row in result)


def test_injected_anomalies_score_highest_with_correct_labels(spark):
    def make_session(
        session_id: str, event_names: list[str], interval: float = 30, **overrides
    ) -> list[dict]:
        session_fields = {
            "session_id": session_id,
            "ip_address": "192.0.2.1",
            "device_category": "phone",
        }
        line_item = {"price": 10.0, "quantity": 1}
        return [
            event(
                f"{session_id}-{i}",
                i * interval,
                name,
                product_id=f"p{i}",
                **session_fields,
                **line_item,
            )
            | {"cart_total": 10.0 * event_names[: i + 1].count("add_to_cart")}
            | (overrides if i % 2 else {})
            for i, name in enumerate(event_names)
        ]

    normal_actions = ["page_view", "view_item", "add_to_cart", "view_item"]
    rows = [
        row
        for i in range(200)
        for row in make_session(f"s{i}", normal_actions[: 1 + i % 4])
    ]
    rows += make_session("crawling", ["page_view"] + ["view_item"] * 80, interval=0.5)
    rows += make_session("tampering", normal_actions, cart_total=-500.0, quantity=-3)
    rows += make_session(
        "tracking", ["purchase", "page_view"] * 2, user_id="u2", client_id=None
    )
    top_anomalies = (
        anomalies.score_session_anomalies(make_staged_df(spark, rows))
        .orderBy(desc("score"))
        .take(3)
    )
    assert {(row.session_id, row.suspicion) for row in top_anomalies} == {
        (name, name) for name in anomalies.ANOMALY_SIGNALS
    }


def test_price_response_is_finite(spark, dataset):
    for row in queries.estimate_price_response(spark, dataset).collect():
        assert math.isfinite(row.elasticity) and row.standard_error > 0


def test_price_response_recovers_known_elasticities(spark):
    rng, true_elasticities, rows = (
        random.Random(3),
        {"toys": -2.0, "tools": 0.0, None: -1.0},
        [],
    )
    for category, true_elasticity in true_elasticities.items():
        for product_number in range(1, 7):
            for price_factor in (0.7, 1.0, 1.4):
                # Higher-priced products have higher base rates, confounding cross-product comparisons.
                add_to_cart_rate = 0.04 * product_number * price_factor**true_elasticity
                event_names = ["view_item"] * 400 + [
                    "add_to_cart"
                ] * rng.binomialvariate(400, add_to_cart_rate)
                product_fields = {
                    "product_id": f"{category}{product_number}",
                    "price": 10.0 * product_number * price_factor,
                }
                rows += [
                    event(
                        f"e{len(rows) + i}",
                        i,
                        name,
                        category=category,
                        **product_fields,
                    )
                    for i, name in enumerate(event_names)
                ]
    rows.append(event("fixed", 0, category="never repriced", product_id="x", price=5.0))
    result = elasticity.estimate_price_elasticity(make_staged_df(spark, rows)).collect()
    assert {row.category for row in result} == set(true_elasticities)
    for row in result:
        assert (
            abs(row.elasticity - true_elasticities[row.category])
            < 3 * row.standard_error
            < 0.5
        )


def test_price_response_counts_all_cart_adds_and_raises_on_nonconvergence(
    spark, monkeypatch
):
    observations = [
        ("view_item", 1.0),
        ("view_item", 2.0),
        ("add_to_cart", 1.0),
        ("add_to_cart", 3.0),
    ]
    observations += [("add_to_cart", None), ("add_to_cart", 1.0)]
    rows = [
        event(f"e{i}", i, name, product_id="p", price=price)
        for i, (name, price) in enumerate(observations)
    ]
    (fit,) = elasticity.estimate_price_elasticity(make_staged_df(spark, rows)).collect()
    assert (fit.views, fit.cart_adds) == (2, 4)
    monkeypatch.setattr(elasticity, "MAX_NEWTON_STEPS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        elasticity.estimate_price_elasticity(make_staged_df(spark, rows))


def test_next_action_does_not_depend_on_future_events(spark):
    def predict_probabilities(*future_actions: str) -> list:
        train_rows = [
            event(f"p{i}", i, "purchase" if i % 3 else "view_item") for i in range(9)
        ]
        indexed_actions = enumerate(["view_item", *future_actions])
        rows = train_rows + [
            event(f"e{i}", 1000 + i, name, session_id="new")
            for i, name in indexed_actions
        ]
        predictions_df = propensity.next_action(make_staged_df(spark, rows), at(500))
        return predictions_df.where("event_id = 'e0'").first().probabilities

    assert predict_probabilities() == predict_probabilities(
        "add_to_cart", "view_item", "add_to_cart"
    )
