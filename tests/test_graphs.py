"""Test graph and frequent itemset queries against in-process reference implementations."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np

from aisleflow.analytics import queries
from tests.support import ask, assert_same_rows

PRODUCT_VIEWS_SQL = """
    SELECT list(product_id ORDER BY place) FROM staged
    WHERE event_name = 'view_item' AND product_id IS NOT NULL GROUP BY session_id"""


def compute_absorption_probabilities(transitions: Counter, goal_states: set) -> dict:
    """Return each state's probability of reaching a goal. States with no transitions are terminal."""
    states = list(
        {state for transition in transitions for state in transition} | goal_states
    )
    state_index = {state: i for i, state in enumerate(states)}
    transition_matrix = np.zeros((len(states), len(states)))
    for (state, target), count in transitions.items():
        if state not in goal_states:
            transition_matrix[state_index[state], state_index[target]] = count
    transition_matrix /= np.maximum(transition_matrix.sum(axis=1, keepdims=True), 1)
    is_goal = [float(state in goal_states) for state in states]
    return dict(
        zip(
            states,
            np.linalg.solve(np.eye(len(states)) - transition_matrix, is_goal).tolist(),
        )
    )


def find_frequent_itemsets(
    baskets: list[set], min_support: int, prefix: tuple = ()
) -> list[tuple]:
    itemsets = []
    for item, count in Counter(item for basket in baskets for item in basket).items():
        if count >= min_support:
            matching_baskets = [basket for basket in baskets if item in basket]
            projected_baskets = [
                {other for other in basket if other > item}
                for basket in matching_baskets
            ]
            itemsets += [([*prefix, item], count)] * bool(prefix)
            itemsets += find_frequent_itemsets(
                projected_baskets, min_support, (*prefix, item)
            )
    return itemsets


def test_identity_clusters(spark, dataset):
    clients_by_user = defaultdict(set)
    users_by_client = defaultdict(set)
    for user, client in ask(
        dataset, "SELECT user_id, client_id FROM staged WHERE user_id <> ''"
    ):
        clients_by_user[user] |= {client} - {None, ""}
        users_by_client[client].add(user)
    expected = {}
    for user in clients_by_user:
        cluster, frontier = set(), {user} - expected.keys()
        while frontier:
            cluster |= frontier
            frontier = {
                u
                for node in frontier
                for c in clients_by_user[node]
                for u in users_by_client[c]
            } - cluster
        cluster_clients = set().union(*[clients_by_user[member] for member in cluster])
        for member in cluster:
            expected[member] = (
                member,
                min(cluster),
                len(cluster),
                len(cluster_clients),
            )
    assert_same_rows(queries.identity_clusters(spark, dataset), expected.values())


def test_product_browse_rank(spark, dataset):
    sessions = [products for (products,) in ask(dataset, PRODUCT_VIEWS_SQL)]
    product_index = {
        product: i
        for i, product in enumerate({p for session in sessions for p in session})
    }
    transition_matrix = np.zeros((len(product_index), len(product_index)))
    for session in sessions:
        for source, target in pairwise(session):
            transition_matrix[product_index[source], product_index[target]] += (
                source != target
            )
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = uniform = np.ones(len(product_index)) / max(len(product_index), 1)
    for _ in range(200):
        scores = 0.15 * uniform + 0.85 * scores @ transition_matrix
    result = queries.product_browse_rank(spark, dataset)
    assert_same_rows(result, zip(product_index, scores.tolist()), tolerance=1e-4)


def test_purchase_reach_probability(spark, dataset):
    paths_sql = "SELECT list((event_name, product_id) ORDER BY place) FROM staged GROUP BY session_id"
    sessions = [states for (states,) in ask(dataset, paths_sql)]
    state_counts = Counter(state for states in sessions for state in states)
    transitions = Counter(
        pair for states in sessions for pair in pairwise([*states, "end"])
    )
    probabilities = compute_absorption_probabilities(
        transitions, {state for state in state_counts if state[0] == "purchase"}
    )
    expected = [
        (*state, count, probabilities[state] if probabilities[state] > 1e-13 else 0.0)
        for state, count in state_counts.items()
    ]
    assert_same_rows(
        queries.purchase_reach_probability(spark, dataset), expected, tolerance=1e-4
    )


def test_source_removal_effect(spark, dataset):
    sessions_sql = """
        SELECT list((utm_source, 'purchase' IN actions) ORDER BY event_time, event_id)
        FROM sessions GROUP BY user_id"""
    start = object()
    conversion = object()
    no_conversion = object()
    transitions, session_counts = Counter(), Counter()
    for (user_sessions,) in ask(dataset, sessions_sql):
        state = start
        for source, purchased in user_sessions:
            session_counts[source] += 1
            transitions[state, source] += 1
            transitions[source, conversion] += purchased
            state = start if purchased else source
        transitions[state, no_conversion] += state is not start

    def compute_conversion_probability(removed_state: object) -> float:
        remaining_transitions = Counter(
            {
                pair: count
                for pair, count in transitions.items()
                if pair[0] != removed_state
            }
        )
        return compute_absorption_probabilities(remaining_transitions, {conversion})[
            start
        ]

    effects = {
        source: 1
        - compute_conversion_probability(source)
        / compute_conversion_probability(no_conversion)
        for source in session_counts
    }
    expected = [
        (s, session_counts[s], e, e / sum(effects.values())) for s, e in effects.items()
    ]
    assert_same_rows(queries.source_removal_effect(spark, dataset), expected)


def test_frequent_product_sets(spark, dataset):
    baskets = [set(products) for (products,) in ask(dataset, PRODUCT_VIEWS_SQL)]
    itemsets = find_frequent_itemsets(baskets, max(5, math.ceil(len(baskets) / 2000)))
    expected = [
        (items, len(items), count, count / len(baskets)) for items, count in itemsets
    ]
    assert_same_rows(queries.frequent_product_sets(spark, dataset), expected)
