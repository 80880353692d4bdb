"""Exact top-k inner-product search on a pivot-distance index (Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. Sorting by this key groups
the vectors into *annuli* around the pivots, and the annuli into shards of bounded size. The
triangle inequality gives an upper bound on a query's score within an annulus. A query scans annuli
in descending order of that bound and stops when it falls below the query's k-th best score.

The search runs in two passes. Each query first searches its own shard to obtain a k-th best score
as a pruning threshold. It is then routed only to the shards of regions whose bounds reach it.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    size,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from aisleflow.llm.arrays import concat_ranges, find_runs
from aisleflow.operators.ranking import latest_per_key, top_per_key
from aisleflow.sources.scratch import materialize

NUM_PIVOTS = 64
SAMPLE_PER_PIVOT = 32
KMEANS_ITERATIONS = 8
SHARD_ROWS = 8_192
MAX_REGIONS = 16_384
ANNULUS_ROWS = 256
BLOCK_ROWS = 4_096
BOUNDS_PER_BATCH = 1 << 20

_NO_SCORE = -(2**63 - 1)
# Bounds are padded by this fraction of the squared norms, which far exceeds any rounding error.
_EPSILON = 1e-6
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of scaled, floored ``embedding`` components.

    Rows are dropped if the id, the vector or a component is null or non-finite, or if the squared
    norm would exceed 62 bits, since scores could then overflow a long. Rows are deduplicated by id,
    keeping the greatest vector.
    """
    scaled = transform("embedding", lambda value: value.cast("double") * scale)
    sq_norm = aggregate(scaled, lit(0.0), lambda acc, value: acc + value * value)
    valid_rows = embeddings.filter(col("vec_id").isNotNull() & (sq_norm < 2.0**62))
    vector = transform(scaled, lambda value: floor(value)).alias("vector")
    return latest_per_key(
        valid_rows.select(col("vec_id").cast("long"), vector), ["vec_id"], []
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to ``dim`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix.flat[concat_ranges(np.arange(len(vectors)) * dim, lengths)] = (
        pc.list_flatten(vectors)
    )
    return matrix


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.square(matrix, dtype=np.float64).sum(1)


def _pivot_distances(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        _squared_norms(matrix)[:, None] - 2 * matrix @ pivots.T + _squared_norms(pivots)
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def _keys(vectors: pa.Array, pivots: np.ndarray) -> pa.Array:
    distances = _pivot_distances(_to_padded_matrix(vectors, pivots.shape[1]), pivots)
    fields = [distances.argmin(1), distances.min(1)]
    return pa.StructArray.from_arrays(fields, ["pivot", "distance"])


def _inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster float64 arithmetic when it is lossless."""
    if _squared_norms(queries).max() * _squared_norms(rows).max() < 2.0**104:
        return (queries.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return queries @ rows.T


@dataclass(frozen=True)
class Annuli:
    """The pivot, inner and outer radii, and maximum squared vector norm of each annulus."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def bounds(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and annulus."""
        query_sq_norms = _squared_norms(queries)[:, None]
        distances = _pivot_distances(queries, pivots)[:, self.pivot]
        min_distance = np.maximum(
            np.maximum(distances - self.outer, self.inner - distances), 0
        )
        distance_bound = (query_sq_norms + self.longest - min_distance**2) / 2
        radius_bound = (queries @ pivots.T)[:, self.pivot] + np.sqrt(
            query_sq_norms
        ) * self.outer
        slack = _EPSILON * (
            query_sq_norms + self.longest + _squared_norms(pivots)[self.pivot]
        )
        return np.minimum(distance_bound, radius_bound) + slack


@dataclass(frozen=True)
class PivotIndex:
    """The indexed rows, the pivots, and a directory of the annuli in each region.

    A region is ``region_shards`` consecutive shards and covers a contiguous key range. Regardless
    of the row count, the directory has fewer entries than the number of regions plus pivots.
    """

    rows: DataFrame
    pivots: np.ndarray
    directory: Annuli
    regions: np.ndarray
    region_shards: int


def _choose_pivots(vectors: DataFrame, num_pivots: int, dim: int) -> np.ndarray:
    """Return the k-means centroids of a random sample of ``SAMPLE_PER_PIVOT`` vectors per pivot."""
    sample_table = (
        vectors.orderBy(xxhash64("vec_id"))
        .limit(num_pivots * SAMPLE_PER_PIVOT)
        .toArrow()
    )
    sample = _to_padded_matrix(sample_table["vector"], dim).astype(np.float64)
    if not len(sample):
        return np.zeros((1, dim))
    pivots = sample[:num_pivots]
    for _ in range(KMEANS_ITERATIONS):
        nearest = _pivot_distances(sample, pivots).argmin(1)
        pivots = np.stack(
            [sample[nearest == pivot].mean(0) for pivot in np.unique(nearest)]
        )
    return pivots


def build_index(
    vectors: DataFrame,
    pivots: int = NUM_PIVOTS,
    shard_rows: int = SHARD_ROWS,
    max_regions: int = MAX_REGIONS,
) -> PivotIndex:
    """Build a pivot index over the output of :func:`quantize_embeddings`.

    The tuning parameters affect performance only, never results. Vectors are zero-padded to the
    largest dimension. The id is part of the sort key, so even duplicate vectors are distributed
    across shards.
    """
    vectors = materialize(vectors.select("vec_id", "vector"))
    row_count, dim = vectors.agg(count("*"), F.max(size("vector"))).first()
    centroids = _choose_pivots(vectors, pivots, dim or 1)
    num_shards = row_count // shard_rows + 1
    region_shards = -(-num_shards // max_regions)

    @arrow_udf("pivot long, distance double")
    def compute_keys(batch: pa.Array) -> pa.Array:
        return _keys(batch, centroids)

    rows = materialize(
        vectors.select("vec_id", "vector", inline(array(compute_keys("vector"))))
        .repartitionByRange(num_shards, "pivot", "distance", "vec_id")
        .withColumn("shard", spark_partition_id())
    )
    sq_norm = aggregate("vector", lit(0.0), lambda acc, value: acc + value * value)
    annulus_stats = [F.min("distance"), F.max("distance"), F.max(sq_norm)]
    region = expr(f"int(shard div {region_shards}) AS region")
    entries = (
        rows.groupBy(region, "pivot").agg(*annulus_stats).toArrow().sort_by("region")
    )
    regions, *annuli = [column.to_numpy() for column in entries.columns]
    return PivotIndex(rows, centroids, Annuli(*annuli), regions, region_shards)


def _search_shard(
    rows: pa.Table, block: pa.Table, pivots: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top ``k`` rows in a shard among those scoring at least its ``floor``."""
    query_ids = block["query_id"].to_numpy()
    thresholds = block["floor"].to_numpy().copy()
    top_scores = np.full((len(block), k), _NO_SCORE)
    top_ids = np.zeros((len(block), k), np.int64)
    if len(rows) and len(block):
        rows = rows.sort_by([("pivot", "ascending"), ("distance", "ascending")])
        ids, pivot, distance = (
            rows[name].to_numpy() for name in ("vec_id", "pivot", "distance")
        )
        matrix, queries = (
            _to_padded_matrix(table["vector"], pivots.shape[1])
            for table in (rows, block)
        )
        sizes = find_runs(pivot)[1]
        starts = np.flatnonzero(
            concat_ranges(np.zeros_like(sizes), sizes) % ANNULUS_ROWS == 0
        )
        ends = np.append(starts[1:], len(rows))
        max_sq_norms = np.maximum.reduceat(_squared_norms(matrix), starts)
        annuli = Annuli(
            pivot[starts], distance[starts], distance[ends - 1], max_sq_norms
        )
        bounds = annuli.bounds(queries, pivots)

        def update_top_k(query_indices: np.ndarray, row_slice: slice) -> None:
            new_scores = _inner_products(queries[query_indices], matrix[row_slice])
            is_self_match = query_ids[query_indices, None] == ids[row_slice]
            new_scores[
                is_self_match | (new_scores < thresholds[query_indices, None])
            ] = _NO_SCORE
            has_candidates = new_scores.max(1) > _NO_SCORE
            query_indices = query_indices[has_candidates]
            new_scores = new_scores[has_candidates]
            all_scores = np.hstack([top_scores[query_indices], new_scores])
            all_ids = np.hstack(
                [
                    top_ids[query_indices],
                    np.broadcast_to(ids[row_slice], new_scores.shape),
                ]
            )
            top_indices = np.lexsort((all_ids, -all_scores))[:, :k]
            top_scores[query_indices] = np.take_along_axis(all_scores, top_indices, 1)
            top_ids[query_indices] = np.take_along_axis(all_ids, top_indices, 1)
            thresholds[query_indices] = np.maximum(
                thresholds[query_indices], top_scores[query_indices, -1]
            )

        # Each query scans 1, 2, 4, ... annuli per round, so many can share one matrix product.
        scan_rounds = np.log2((-bounds).argsort(1).argsort(1) + 1).astype(int)
        for scan_round in range(scan_rounds.max() + 1):
            for annulus, row_slice in enumerate(map(slice, starts, ends)):
                active_queries = np.flatnonzero(
                    (scan_rounds[:, annulus] == scan_round)
                    & (bounds[:, annulus] >= thresholds)
                )
                if len(active_queries):
                    update_top_k(active_queries, row_slice)
    is_hit = top_scores > _NO_SCORE
    hits = {
        "query_id": query_ids.repeat(is_hit.sum(1)),
        "vec_id": top_ids[is_hit],
        "score": top_scores[is_hit],
    }
    return pa.table(hits)


def _candidate_regions(index: PivotIndex) -> Column:
    """Return the regions whose upper bound for a query's ``vector`` is at least its ``floor``."""
    pivots = index.pivots
    directory = index.directory
    regions = index.regions

    @arrow_udf("array<int>")
    def route_queries(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
        batch_size = BOUNDS_PER_BATCH // (len(regions) + 1) + 1
        routes = []
        for start in range(0, len(vectors), batch_size):
            queries = _to_padded_matrix(
                vectors[start : start + batch_size], pivots.shape[1]
            )
            batch_thresholds = thresholds[start : start + batch_size].to_numpy()[
                :, None
            ]
            is_candidate = directory.bounds(queries, pivots) >= batch_thresholds
            routes += [
                np.unique(regions[annulus_mask]) for annulus_mask in is_candidate
            ]
        return pa.array(routes, pa.list_(pa.int32()))

    return route_queries("vector", "floor")


def find_top_k_neighbours(
    index: PivotIndex, is_query: Column, k: int = 10, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find the top ``k`` other rows by inner product for each indexed row matching ``is_query``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. If there are fewer than ``k``
    other rows, all are returned. Ties are broken by the smaller id. Each task holds one shard and a
    block of at most roughly ``block_rows`` queries.
    """
    queries = index.rows.filter(is_query).selectExpr(
        "vec_id AS query_id", "vector", "shard"
    )
    num_blocks = queries.count() // block_rows + 1
    search = partial(_search_shard, pivots=index.pivots, k=k)

    def run_search_pass(routed_queries: DataFrame) -> DataFrame:
        block_id = pmod(xxhash64("query_id"), lit(num_blocks))
        routed_queries = materialize(routed_queries.withColumn("block", block_id))
        shard_blocks = (
            routed_queries.select("shard", "block").distinct().toDF("called", "block")
        )
        rows = index.rows.join(shard_blocks, col("shard") == col("called"))
        cogrouped = rows.groupBy("shard", "block").cogroup(
            routed_queries.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            lambda shard, block: search(shard, block), _HITS_SCHEMA
        )

    first_pass_hits = materialize(
        run_search_pass(queries.withColumn("floor", lit(_NO_SCORE)))
    )
    thresholds = first_pass_hits.groupBy("query_id").agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    first_shard = col("region") * index.region_shards
    shards = sequence(first_shard, first_shard + index.region_shards - 1)
    second_pass_queries = (
        queries.join(thresholds, "query_id", "left")
        .withColumn("floor", coalesce("floor", lit(_NO_SCORE)))
        .withColumn("region", explode(_candidate_regions(index)))
        .withColumn("shard", explode(array_remove(shards, col("shard"))))
    )
    order = [desc("score"), "vec_id"]
    ranked = top_per_key(
        first_pass_hits.union(run_search_pass(second_pass_queries)),
        ["query_id"],
        order,
        k,
        "rank",
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
