"""Tests that compare pivot index search with brute-force k-nearest-neighbour search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from aisleflow.llm.neighbours import (
    build_index,
    quantize_embeddings,
    find_top_k_neighbours,
)
from tests.llm.corpora import table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows, query_modulus, k):
    vectors = {
        vec_id: [math.floor(1024 * value) for value in vector]
        for vec_id, vector in rows
    }
    neighbours = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % query_modulus == 0):
        candidate_ids = vectors.keys() - {query_id}
        ranked = sorted(
            (-sum(map(int.__mul__, vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        )
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbours


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 8))
    return centres[rng.integers(12, size=count)] + rng.normal(0, 0.05, (count, 8))


@pytest.mark.parametrize("scale", [1, 100_000])
def test_search_is_exact_with_duplicate_vectors_and_varying_norms(spark, scale):
    vectors = (
        generate_clustered_vectors(900)
        * np.random.default_rng(1).uniform(0.2, 2, (900, 1))
        * scale
    )
    vectors[::3], vectors[20] = vectors[0], 0
    rows = list(enumerate(vectors.tolist()))
    index = build_index(
        quantize_embeddings(table(spark, EMBEDDINGS_SCHEMA, rows)),
        pivots=10,
        shard_rows=100,
    )
    neighbours_df = find_top_k_neighbours(index, col("vec_id") % 20 == 0, block_rows=20)
    assert sorted(neighbours_df.collect()) == brute_force_knn(rows, 20, 10)
    assert index.rows.groupBy("shard").count().agg(F.max("count")).first()[0] < 200


def test_directory_size_is_bounded_regardless_of_shard_count(spark):
    rows = list(enumerate(generate_clustered_vectors(600).tolist()))
    vectors_df = quantize_embeddings(table(spark, EMBEDDINGS_SCHEMA, rows))
    index = build_index(vectors_df, pivots=6, shard_rows=20, max_regions=4)
    assert index.rows.select("shard").distinct().count() > 25
    assert len(index.regions) < 4 + 6
    neighbours_df = find_top_k_neighbours(index, col("vec_id") % 20 == 0)
    assert sorted(neighbours_df.collect()) == brute_force_knn(rows, 20, 10)


def test_upper_bounds_hold_and_prune_most_annuli(spark):
    vectors = generate_clustered_vectors(1_000)
    index = build_index(
        quantize_embeddings(
            table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
        )
    )
    index_rows = index.rows.collect()
    matrix, pivot_ids = (
        np.array([row[name] for row in index_rows]) for name in ("vector", "pivot")
    )
    scores = matrix[:50] @ matrix.T
    bounds = index.directory.bounds(matrix[:50], index.pivots)
    max_scores = np.stack(
        [scores[:, pivot_ids == pivot_id].max(1) for pivot_id in index.directory.pivot],
        1,
    )
    assert (bounds >= max_scores).all()
    assert (bounds >= np.sort(scores)[:, [-11]]).mean() < 0.2


def test_handles_edge_case_vectors_and_conflicting_column_names(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [1.0]),
        (2, []),
        (3, [-0.0001, 0.5, 9.0]),
        (-4, [0.0, 1.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [math.inf]),
        (9, [1e30]),
    ]
    null_or_duplicate_id_rows = [(None, [5.0, 5.0]), (0, [1.0, 2.0]), (1, [0.5])]
    df = table(
        spark, EMBEDDINGS_SCHEMA, valid_rows + invalid_rows + null_or_duplicate_id_rows
    )
    df = df.withColumns(
        dict.fromkeys(["vector", "pivot", "shard", "score"], lit("other"))
    )
    neighbours_df = find_top_k_neighbours(
        build_index(quantize_embeddings(df)), col("vec_id") % 2 == 0
    )
    assert sorted(neighbours_df.collect()) == brute_force_knn(valid_rows, 2, 10)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    index = build_index(quantize_embeddings(table(spark, EMBEDDINGS_SCHEMA, rows)))
    assert find_top_k_neighbours(index, lit(True)).collect() == []
