"""Entry points that run each report against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from aisleflow.analytics import (
    attribution,
    customers,
    funnels,
    paths,
    products,
    revenue,
    sessions,
    sketches,
    walks,
)
from aisleflow.functions.events import is_valid
from aisleflow.sources.dataset import read_table
from aisleflow.sources.scratch import new_workspace
from aisleflow.sources.table import Table
from aisleflow.warehouse.dimensions import get_current_versions
from aisleflow.warehouse.inputs import (
    deliveries,
    read_staged_actions,
    read_staged_events,
    read_staged_events_low_shuffle,
)


def session_summary(spark: SparkSession, dataset: str) -> DataFrame:
    """Return one row per session with its source, duration, actions and revenue."""
    return sessions.summarize_sessions(read_staged_events(spark, dataset))


def session_transitions(spark: SparkSession, dataset: str) -> DataFrame:
    """Count transitions between consecutive actions within sessions, including session exits."""
    return sessions.transitions(read_staged_actions(spark, dataset))


def session_rule_violations(spark: SparkSession, dataset: str) -> DataFrame:
    """Find events that violate the business rules for a session."""
    return sessions.find_rule_violations(read_staged_events(spark, dataset))


def running_cart_total(spark: SparkSession, dataset: str) -> DataFrame:
    """Recompute each session's cart total from add-to-cart events, alongside the reported total."""
    return sessions.compute_running_cart_totals(read_staged_events(spark, dataset))


def abandoned_carts(spark: SparkSession, dataset: str) -> DataFrame:
    """Find sessions that left unpurchased items in the cart, with the abandoned value."""
    return sessions.find_abandoned_carts(read_staged_events(spark, dataset))


def time_to_purchase(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute exact quantiles of the time to a session's first purchase, by source and device."""
    return sessions.compute_time_to_purchase(read_staged_actions(spark, dataset))


def landing_page_conversion(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute bounces and purchases by landing page and campaign."""
    return sessions.compute_landing_page_metrics(read_staged_events(spark, dataset))


def sample_sessions(spark: SparkSession, dataset: str) -> DataFrame:
    """Return a deterministic 10% sample of complete sessions."""
    sampled = sessions.sample(read_staged_actions(spark, dataset))
    return sampled.select(
        "event_id", "session_id", "user_id", "event_time", "event_name"
    )


def top_session_paths(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the 20 most common session paths for each traffic source."""
    return paths.get_top_paths(read_staged_actions(spark, dataset))


def ordered_funnel(spark: SparkSession, dataset: str) -> DataFrame:
    """Count sessions per source that reach each step in order, with step-to-step conversion rates."""
    return funnels.compute_ordered_funnel(read_staged_actions(spark, dataset))


def funnel_cube(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the funnel for every combination of date, source and device, with all subtotals."""
    return funnels.compute_funnel_cube(read_staged_actions(spark, dataset))


def funnel_as_of_event_time(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the funnel by each user's source as of event time."""
    facts = read_table(spark, dataset, "loaded_events")
    return funnels.compute_point_in_time_funnel(
        facts, read_table(spark, dataset, "user_versions")
    )


def revenue_trend(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute daily revenue and buyers, with rolling 7-day revenue and week-over-week change."""
    return revenue.compute_daily_trend(read_table(spark, dataset, "revenue_archive"))


def net_order_values(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each purchase's net value, excluding earlier purchases included in its cart total."""
    return revenue.compute_net_order_values(read_staged_actions(spark, dataset))


def purchases_at_listed_price(spark: SparkSession, dataset: str) -> DataFrame:
    """Price each stored purchase using the product version valid at event time."""
    purchases = read_table(spark, dataset, "loaded_purchases")
    return revenue.join_point_in_time_prices(
        purchases, read_table(spark, dataset, "product_versions")
    )


def cohort_retention(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute retention and buyer counts by week for weekly user cohorts."""
    stored = read_table(spark, dataset, "loaded_events")
    events = customers.merge_with_stored_events(
        read_staged_actions(spark, dataset), stored
    )
    return customers.compute_cohort_retention(events)


def rolling_active_users(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active users, with new users and stickiness."""
    return customers.compute_rolling_active_users(read_staged_actions(spark, dataset))


def buyer_rfm_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend."""
    return customers.compute_rfm_scores(read_staged_actions(spark, dataset))


def automated_clients(spark: SparkSession, dataset: str) -> DataFrame:
    """Detect likely bots by each client's peak event rate."""
    return customers.detect_automated_clients(read_staged_actions(spark, dataset))


def identity_clusters(spark: SparkSession, dataset: str) -> DataFrame:
    """Cluster users that are transitively connected through shared clients."""
    return customers.find_identity_clusters(read_staged_actions(spark, dataset))


def multi_touch_attribution(spark: SparkSession, dataset: str) -> DataFrame:
    """Attribute revenue to buyers' recent sources using first-touch, last-touch and linear models."""
    return attribution.compute_multi_touch_attribution(
        read_staged_actions(spark, dataset)
    )


def source_removal_effect(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the share of conversions that would be lost without each traffic source."""
    return attribution.compute_removal_effects(read_staged_actions(spark, dataset))


def top_products_by_category(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the ten best sellers per category, with views, cart additions and conversion rate."""
    return products.get_best_sellers(read_staged_events(spark, dataset))


def products_carted_together(spark: SparkSession, dataset: str) -> DataFrame:
    """Find product pairs added to the same cart, with confidence and lift."""
    return products.find_cart_product_pairs(read_staged_events(spark, dataset))


def approx_similar_products(spark: SparkSession, dataset: str) -> DataFrame:
    """Find similar product pairs by the Jaccard similarity of their viewing sessions."""
    return products.find_similar_products(read_staged_events(spark, dataset))


def frequent_product_sets(spark: SparkSession, dataset: str) -> DataFrame:
    """Find all frequent itemsets of two or more products viewed in the same session."""
    return products.find_frequent_itemsets(read_staged_events(spark, dataset))


def product_browse_rank(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute product PageRank over transitions between consecutive product views."""
    return walks.compute_product_pagerank(read_staged_events(spark, dataset))


def purchase_reach_probability(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the probability that a session reaches a purchase from each (action, product) state."""
    return walks.compute_purchase_probabilities(
        read_staged_events_low_shuffle(spark, dataset)
    )


def approx_funnel(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute a fast approximation of the conversion funnel from the warehouse tables."""
    users = get_current_versions(read_table(spark, dataset, "user_versions"))
    return sketches.estimate_funnel(read_table(spark, dataset, "loaded_events"), users)


def approx_weekly_reach(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate weekly users and sessions per source from stored daily sketches."""
    sketch_table = Table(
        spark, new_workspace(spark, "reach"), sketches.DAILY_REACH_SCHEMA
    )
    sketch_table.append(
        sketches.build_daily_reach_sketches(
            deliveries(spark, dataset).filter(is_valid())
        )
    )
    return sketches.estimate_weekly_reach(sketch_table.read())


def approx_delay_quantiles(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate daily delivery delay quantiles per device, for tuning the watermark delay."""
    return sketches.estimate_delay_quantiles(deliveries(spark, dataset))


def approx_heavy_keys(spark: SparkSession, dataset: str) -> DataFrame:
    """Find the heavy hitters among users, clients, IP addresses and products in the feed."""
    key_cols = ["user_id", "client_id", "ip_address", "product_id"]
    return sketches.find_heavy_hitters(deliveries(spark, dataset), key_cols)
