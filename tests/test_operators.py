"""Test generic operators against reference implementations, using low limits to cover all paths."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations
from math import ceil

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    lag,
    lead,
    lit,
    struct,
)

from aisleflow.analytics import attribution, paths, products, walks
from aisleflow.operators import absorption
from aisleflow.operators.components import connected_components
from aisleflow.operators.itemsets import frequent_itemsets
from aisleflow.operators.joins import (
    find_candidate_versions,
    skew_join,
    with_version_at,
)
from aisleflow.operators.markov import compute_walk_expectations
from aisleflow.operators.ordered import (
    running_max,
    running_sum,
    with_neighbours,
    with_running,
)
from aisleflow.operators.overlaps import find_overlapping_pairs
from aisleflow.operators.propagation import LinearIteration, propagate
from aisleflow.operators.ranking import exact_quantiles, latest_per_key
from aisleflow.schema import DOUBLE, LONG, TEXT, TIME, record
from aisleflow.session import create_small_dataframe
from aisleflow.warehouse.inputs import read_staged_actions
from tests.support import (
    assert_same_rows,
    at,
    event,
    collect_sorted_rows,
    make_staged_df,
)
from tests.test_graphs import find_frequent_itemsets


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def table(spark):
    return lambda rows, **columns: create_small_dataframe(
        spark, rows, record(**columns)
    )


@pytest.fixture
def timeline(table, rng):
    keys = ["hot", "hot", "a", "", None]
    values = [None, None, -3, 0, 5, 8]
    rows = [
        (rng.choice(keys), n, rng.choice(values)) for n in rng.sample(range(2000), 400)
    ]
    return table(rows, key=TEXT, n=LONG, value=LONG)


@pytest.mark.parametrize("width", [1, 30, 5000])
def test_with_neighbours_matches_lag_and_lead(timeline, width):
    window = Window.partitionBy("key").orderBy("n")
    value = struct("value")
    assert_same_rows(
        with_neighbours(timeline, ["key"], ["n"], floor(col("n") / width), "value"),
        timeline.select("*", lag(value).over(window), lead(value).over(window)),
    )


@pytest.mark.parametrize("width", [1, 30, 5000])
@pytest.mark.parametrize(
    "key, include_current", [(["key"], True), (["key"], False), ([], True)]
)
def test_running_aggregates_match_window_functions(
    timeline, width, key, include_current
):
    end = 0 if include_current else -1
    window = (
        Window.partitionBy(*key)
        .orderBy("n")
        .rowsBetween(Window.unboundedPreceding, end)
    )
    value = col("value")
    block = floor(col("n") / width)
    running_aggs = {"total": running_sum(value), "top": running_max(value)}
    expected_cols = [
        coalesce(F.sum(value).over(window), lit(0)),
        F.max(value).over(window),
    ]
    assert_same_rows(
        with_running(timeline, key, ["n"], block, include_current, **running_aggs),
        timeline.select("*", *expected_cols),
    )


def test_latest_per_key_breaks_ties_by_remaining_columns(table):
    rows = [
        ("k", 1, "z"),
        ("k", 2, None),
        ("k", 2, "a"),
        ("k", 2, "B"),
        (None, 0, None),
    ]
    latest_df = latest_per_key(table(rows, key=TEXT, n=LONG, text=TEXT), ["key"], ["n"])
    assert_same_rows(latest_df, [("k", 2, "a"), (None, 0, None)])


def test_exact_quantiles(table, rng):
    groups = {
        "wide": [rng.randrange(-(10**7), 10**7) for _ in range(501)],
        "ties": [rng.choice([0, 65_535, 65_536]) for _ in range(40)],
        None: [7],
    }
    df = table(
        [(key, n) for key, values in groups.items() for n in values], key=TEXT, n=LONG
    )
    quantiles = {"low": Fraction(1, 10), "middle": Fraction(1, 2), "top": Fraction(1)}
    expected = [
        (key, len(values), sum(values) / len(values))
        + tuple(sorted(values)[ceil(q * len(values)) - 1] for q in quantiles.values())
        for key, values in groups.items()
    ]
    assert_same_rows(exact_quantiles(df, ["key"], "n", quantiles), expected)


def test_skew_join_is_null_safe(table):
    df = table([("a",), ("",), (None,)], key=TEXT)
    lookup_df = table([("a", 1), (None, 2)], key=TEXT, n=LONG)
    assert_same_rows(
        skew_join(df, lookup_df, ["key"], "left"), [("a", 1), ("", None), (None, 2)]
    )


@pytest.mark.parametrize("seconds", [7, 100, 86_400])
def test_point_in_time_join_selects_latest_overlapping_version(table, rng, seconds):
    spans = [
        (start, start + rng.choice([-1, 0, 3, 7, 90]))
        for start in rng.sample(range(500), 60)
    ]
    history = [("k", at(start), at(end), start) for start, end in spans]
    history.append(("k", at(400.5), None, -1))
    rows = [
        (key, at(second)) for key in ("k", "other", None) for second in range(-5, 620)
    ]

    def get_expected_label(key, ts):
        valid = [v for v in history if v[0] == key and v[1] <= ts < (v[2] or at(10**6))]
        return max(valid, key=lambda version: version[1])[3] if valid else None

    versions_df = table(history, key=TEXT, valid_from=TIME, valid_to=TIME, label=LONG)
    df = table(rows, key=TEXT, time=TIME)
    bucket_width = timedelta(seconds=seconds)
    result = with_version_at(df, versions_df, "key", "time", ["label"], bucket_width)
    assert_same_rows(
        result.select("key", "time", "version.label"),
        [(*row, get_expected_label(*row)) for row in rows],
    )


@pytest.mark.parametrize("length", [1, 3, 70])
def test_candidate_versions_are_bounded_and_include_valid_version(table, length):
    days = [at(86_400 * day) for day in range(-21_000, -18_000)]
    spans = list(zip(days[::length], [*days[length::length], None]))
    history_df = table(
        [("k", *span) for span in spans], key=TEXT, valid_from=TIME, valid_to=TIME
    )
    buckets_df = table([("k", day) for day in days], key=TEXT, day=TIME)
    candidates_df = find_candidate_versions(
        history_df, buckets_df, "key", "day", timedelta(days=1)
    )
    assert candidates_df.count() < 50 * len(days)
    valid_df = candidates_df.filter(
        "valid_from <= day AND (valid_to IS NULL OR day < valid_to)"
    )
    expected = [(day, spans[i // length][0]) for i, day in enumerate(days)]
    assert_same_rows(valid_df.select("day", "valid_from"), expected)


@pytest.fixture
def baskets(rng) -> list[set[str]]:
    """Return many small baskets and a few very large ones, including two of equal size."""
    sizes = [rng.randrange(1, 6) for _ in range(300)] + [33, 40, 70, 70, 150, 400]
    small = [
        {f"p{rng.randrange(1 + rng.randrange(400))}" for _ in range(n)}
        for n in sizes[:300]
    ]
    return small + [{f"p{i}" for i in rng.sample(range(400), n)} for n in sizes[300:]]


def make_basket_items_df(table, baskets):
    rows = [(f"g{i}", item) for i, basket in enumerate(baskets) for item in basket]
    return table(rows, group=TEXT, item=TEXT)


def compute_pairwise_overlaps(baskets) -> list[tuple]:
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return [
        (a, b, item_counts[a], item_counts[b], count)
        for (a, b), count in pair_counts.items()
    ]


@pytest.mark.parametrize("least", [2, 4])
def test_overlapping_pairs_with_large_groups(table, baskets, least):
    min_overlap = lit(least)
    result = find_overlapping_pairs(
        make_basket_items_df(table, baskets),
        lambda *_: min_overlap,
        lambda _: min_overlap,
    )
    assert_same_rows(
        result,
        [pair for pair in compute_pairwise_overlaps(baskets) if pair[-1] >= least],
    )


def test_similar_products_with_large_sessions(spark, baskets):
    views = [
        event(f"{i}-{item}", 0, session_id=f"s{i}", product_id=item)
        for i, basket in enumerate(baskets)
        for item in basket
    ]
    expected = [
        (a, b, overlap / (size_a + size_b - overlap))
        for a, b, size_a, size_b, overlap in compute_pairwise_overlaps(baskets)
        if min(size_a, size_b) >= 5 and 5 * overlap >= size_a + size_b - overlap
    ]
    assert expected
    assert_same_rows(
        products.find_similar_products(make_staged_df(spark, views)), expected
    )


def test_full_catalogue_group_avoids_pair_explosion(spark):
    # Generating every item pair in the group "all" would produce 20 billion rows.
    items_df = spark.range(200_000).select(col("id").alias("item"))
    group_id = floor(col("item") / 2).cast("string")
    members_df = items_df.select(
        explode(array(lit("all"), group_id)).alias("group"), "item"
    )
    assert (
        find_overlapping_pairs(members_df, lambda *_: lit(2), lambda _: lit(2)).count()
        == 100_000
    )
    assert frequent_itemsets(members_df, 2).count() == 100_000


@pytest.mark.parametrize("long_basket", [0, 5, 10**6])
def test_frequent_itemsets_of_any_size(table, baskets, long_basket):
    baskets += [set("abcdefg")] * 5
    expected = find_frequent_itemsets(baskets, 5)
    assert (list("abcdefg"), 5) in expected
    assert_same_rows(
        frequent_itemsets(make_basket_items_df(table, baskets), 5, long_basket),
        expected,
    )


def test_connected_components_on_chain_star_and_pair_graphs(table, rng):
    chain = [f"c{i}" for i in rng.sample(range(3000), 3000)]
    edges = list(zip(chain, chain[1:])) + [("hub", f"h{i}") for i in range(500)]
    edges += [("x", "y"), ("y", "x"), ("alone", "alone")]
    components = defaultdict(set)
    for node, component_id in connected_components(
        table(edges, a=TEXT, b=TEXT)
    ).collect():
        components[component_id].add(node)
    assert sorted(map(len, components.values())) == [2, 501, 3000]
    assert all(component_id in nodes for component_id, nodes in components.items())


def test_propagation_disables_aqe_without_changing_caller_conf(
    spark, table, monkeypatch
):
    next_pass = LinearIteration.next_pass
    captured_confs = []

    def spy_next_pass(self, state_df):
        captured_confs.append(
            (
                spark.conf.getAll,
                state_df.sparkSession.conf.get("spark.sql.adaptive.enabled"),
            )
        )
        return next_pass(self, state_df)

    monkeypatch.setattr(LinearIteration, "next_pass", spy_next_pass)
    original_conf = spark.conf.getAll
    edges_df = table([("a", "a", 0.1)], source=TEXT, target=TEXT, share=DOUBLE)
    totals_df = propagate(table([("a", 1.0)], node=TEXT, seed=DOUBLE), edges_df, 1e-3)
    assert captured_confs and all(
        conf == (original_conf, "false") for conf in captured_confs
    )
    assert totals_df.sparkSession is spark


@pytest.mark.parametrize("max_links", [1, 10**6])
def test_propagation_solves_the_linear_system(table, rng, max_links):
    weights = np.zeros((60, 60))
    for source in range(55):
        weights[rng.sample(range(55), 3), source] = 0.15
    weights[55, 0] = weights[56, 55] = 1e-20
    seeds = np.array([1.0] * 3 + [0.0] * 57)
    edges = [(str(s), str(t), weights[t, s]) for t, s in zip(*weights.nonzero())]
    totals_df = propagate(
        table(zip(map(str, range(60)), seeds), node=TEXT, seed=DOUBLE),
        table(edges, source=TEXT, target=TEXT, share=DOUBLE),
        tolerance=1e-4,
        max_links=max_links,
    )
    expected = sum(
        np.linalg.matrix_power(weights, steps) @ seeds for steps in range(100)
    )
    assert_same_rows(
        totals_df, zip(map(str, range(60)), expected.tolist()), tolerance=1e-3
    )


@pytest.mark.parametrize("size", [10, 2_000])
def test_walk_expectations_match_fundamental_matrix(table, rng, size):
    transitions = np.zeros((size, size))
    rewards = [rng.random() for _ in range(size)]
    for state in range(size - 1):
        transitions[state, rng.randrange(3)] += 0.5
        transitions[rng.randrange(3), state] += 0.3 / size
        transitions[state, rng.randrange(size)] += 0.1 * (state % 5 == 0)
    states_df = table(zip(map(str, range(size)), rewards), state=TEXT, reward=DOUBLE)
    edges = [
        (str(s), str(t), transitions[s, t]) for s, t in zip(*transitions.nonzero())
    ]
    visits = np.linalg.inv(np.eye(size) - transitions)
    assert_same_rows(
        compute_walk_expectations(
            states_df, table(edges, state=TEXT, target=TEXT, share=DOUBLE)
        ),
        zip(
            map(str, range(size)),
            visits.diagonal().tolist(),
            (visits @ rewards).tolist(),
        ),
    )


@pytest.mark.parametrize("products_seen, views", [(2, 2_000), (300, 300)])
def test_long_sessions_converge_in_few_passes(spark, monkeypatch, products_seen, views):
    def make_views(session_id: str) -> list[dict]:
        specs = [(f"{session_id}{n}", n, f"p{n % products_seen}") for n in range(views)]
        return [
            event(event_id, n, session_id=session_id, product_id=product_id)
            for event_id, n, product_id in specs
        ]

    passes, next_pass = [], LinearIteration.next_pass
    monkeypatch.setattr(
        LinearIteration, "next_pass", lambda *args: passes.append(1) or next_pass(*args)
    )
    rows = [
        *make_views("buys"),
        event("last", views, "purchase", session_id="buys"),
        *make_views("leaves"),
    ]
    result = walks.compute_purchase_probabilities(make_staged_df(spark, rows)).filter(
        "event_name = 'view_item'"
    )
    assert_same_rows(
        result.select("probability"), [(0.5,)] * products_seen, tolerance=1e-3
    )
    assert len(passes) < 8


def test_converged_nodes_are_excluded_from_later_passes(spark, table, monkeypatch):
    node_counts = []
    next_pass = LinearIteration.next_pass
    monkeypatch.setattr(
        LinearIteration,
        "next_pass",
        lambda self, state_df: node_counts.append(state_df.count())
        or next_pass(self, state_df),
    )
    seeds_df = spark.range(20_000).selectExpr(
        "id AS node", "if(id < 2, 0D, 0.25D) AS seed"
    )
    edges = [(1, 0, 0.8), (0, 1, 0.8), (2, 0, 0.2), (3, 2, 0.1), (2, 3, 0.1)]
    edges_df = table(edges, source=LONG, target=LONG, share=DOUBLE)
    upstream_prob = 0.25 / 0.9
    downstream_prob = 0.2 * 0.25 / 0.9 / (1 - 0.64)
    expected = enumerate(
        [
            downstream_prob,
            0.8 * downstream_prob,
            upstream_prob,
            upstream_prob,
            *[0.25] * 19_996,
        ]
    )
    assert_same_rows(
        absorption.compute_absorption_probabilities(seeds_df, edges_df, 1e-4),
        expected,
        tolerance=1e-4,
    )
    assert node_counts[0] == 20_000 and set(node_counts[1:]) == {2}


def test_crawler_sessions_do_not_cause_pair_explosion(spark):
    # Each product has seven non-crawler sessions. Only the first two products share theirs.
    session_expr = "concat(greatest(id div 10, 1), '-', id % 10)"
    views_df = spark.range(2_000_000).selectExpr(
        "'view_item' AS event_name",
        "string(id div 10) AS product_id",
        f"if(id % 10 < 3, concat('crawler', id % 10), {session_expr}) AS session_id",
    )
    assert collect_sorted_rows(products.find_similar_products(views_df)) == [
        ("0", "1", 1.0)
    ]


def test_attribution_handles_large_cart_totals_without_overflow(spark):
    cart_totals = {"a": 3e38, "b": 1e23, "c": 12.5}
    rows = [
        event(source, i * 10**6, "purchase", session_id=source, utm_source=source)
        | {"cart_total": total}
        for i, (source, total) in enumerate(cart_totals.items())
    ]
    expected = [(source, total, total, total) for source, total in cart_totals.items()]
    assert_same_rows(
        attribution.compute_multi_touch_attribution(make_staged_df(spark, rows)),
        expected,
        tolerance=1e-6,
    )


@pytest.mark.parametrize("count", [2, 20])
def test_top_paths_are_independent_of_long_session_threshold(spark, dataset, count):
    events_df = read_staged_actions(spark, dataset)
    expected = collect_sorted_rows(paths.get_top_paths(events_df, count))
    assert_same_rows(paths.get_top_paths(events_df, count, long_session=3), expected)
