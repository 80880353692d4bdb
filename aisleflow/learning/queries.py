"""Entry points that train and apply each model on a dataset directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aisleflow.functions.clock import timestamp_literal
from aisleflow.learning import (
    anomalies,
    elasticity,
    forecast,
    propensity,
    recommender,
    segments,
    vectors,
)
from aisleflow.sources.dataset import read_table
from aisleflow.warehouse.inputs import (
    read_staged_actions,
    read_staged_events,
    read_staged_events_low_shuffle,
)
from aisleflow.warehouse.staging import ACTION_FIELDS

# The last week of the dataset's events and of its revenue archive are held out.
EVENT_CUTOFF = datetime(2025, 3, 31)
REVENUE_CUTOFF = datetime(2025, 1, 27)


def predict_session_purchase(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict each held-out session's purchase probability from its initial events."""
    return propensity.score_purchase_propensity(
        read_staged_events(spark, dataset), EVENT_CUTOFF
    )


def predict_next_action(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict next-action and drop-off probabilities for each event in a held-out session."""
    return propensity.next_action(
        read_staged_events_low_shuffle(spark, dataset, ACTION_FIELDS), EVENT_CUTOFF
    )


def predict_user_return(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict the probability that each existing user returns in the held-out week."""
    return propensity.score_return_propensity(
        read_staged_actions(spark, dataset), EVENT_CUTOFF
    )


def recommend_products(spark: SparkSession, dataset: str) -> DataFrame:
    """Recommend ten unseen products per user, based on events before the held-out week."""
    training_events = read_staged_events(spark, dataset).filter(
        col("event_time") < timestamp_literal(EVENT_CUTOFF)
    )
    return recommender.recommend(training_events)


def segment_shoppers(spark: SparkSession, dataset: str) -> DataFrame:
    """Cluster users into five segments by session, view, cart add and purchase counts."""
    return segments.segment_shoppers(read_staged_actions(spark, dataset))


def forecast_hourly_revenue(spark: SparkSession, dataset: str) -> DataFrame:
    """Return actual and forecast revenue for each hour of the held-out week."""
    return forecast.forecast_revenue(
        read_table(spark, dataset, "revenue_archive"), REVENUE_CUTOFF
    )


def learn_product_vectors(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute product embeddings such that co-viewed products have similar vectors."""
    return vectors.compute_product_embeddings(read_staged_events(spark, dataset))


def score_unusual_sessions(spark: SparkSession, dataset: str) -> DataFrame:
    """Score each session for crawling, cart tampering and broken tracking."""
    return anomalies.score_session_anomalies(
        read_staged_events_low_shuffle(spark, dataset)
    )


def estimate_price_response(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate the price elasticity of cart additions for each category."""
    return elasticity.estimate_price_elasticity(read_staged_events(spark, dataset))
