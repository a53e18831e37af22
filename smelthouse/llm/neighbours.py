"""Approximate Euclidean nearest neighbour search using a forest of random-projection trees.

The hyperplanes are fitted on a bounded sample, and each row is indexed by its leaf in every tree. A
query probes the leaves of all trees through a single priority queue, with the number of probes
calibrated on measured recall. Queries and rows are then grouped by leaf into blocks of bounded
size, where the candidates are reranked by exact distance.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from smelthouse.llm.arrays import (
    to_list_array,
    flatten_lists,
    flatten_matrix,
    run_start_mask,
    run_offsets,
    ragged_indices,
)
from smelthouse.llm.forest import Forest
from smelthouse.llm.tasks import map_batches, map_groups
from smelthouse.operators.frames import union_all
from smelthouse.operators.joins import lookup
from smelthouse.storage.scratch import materialize, materialize_result

# Minimum sampled vectors per leaf, and the number of trial queries used to measure recall.
_SAMPLED_PER_LEAF, _TRIALS = 8, 200

# Well above the relative rounding error of a squared distance computed from dot products.
_ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class VectorIndex:
    """A fitted forest, its training sample, and the indexed ``rows`` with their ``leaves``."""

    forest: Forest
    sample: np.ndarray
    rows: DataFrame


def build_index(
    vectors: DataFrame,
    trees: int = 8,
    leaf_rows: int = 128,
    sample_rows: int = 16384,
    seed: int = 0,
) -> VectorIndex:
    """Build an index from the ``vec_id`` and ``embedding`` columns.

    The hyperplanes are fitted on up to ``sample_rows`` distinct vectors. ``leaf_rows`` is the
    approximate minimum leaf size; leaves are larger when the sample size limits tree depth.

    Rows are skipped if their id is null, or their vector is null, zero, has a null or non-finite
    component or differs from the most common dimension. Rows with duplicate ids are all indexed and
    count as one neighbour at the minimum distance. Other columns are ignored; input may be empty.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    length_counts = valid_vectors.groupBy(size("embedding").alias("length")).count()
    length, count = length_counts.orderBy(desc("count"), "length").first() or (1, 0)
    valid_vectors = valid_vectors.filter(size("embedding") == length)

    fraction = min(1.0, 2 * sample_rows / max(count, 1))
    sampled = valid_vectors.filter(
        pmod(xxhash64("vec_id", lit(seed)), lit(1 << 53)) < fraction * 2**53
    )
    shuffled = (
        sampled.select("embedding").distinct().orderBy(xxhash64("embedding", lit(seed)))
    )
    sample = _to_matrix(
        shuffled.limit(sample_rows).toArrow()["embedding"].combine_chunks(), length
    )

    n_leaves = max(1, min(count // leaf_rows, len(sample) // _SAMPLED_PER_LEAF))
    forest = Forest.fit(sample, trees, int(math.log2(n_leaves)), seed)
    return VectorIndex(
        forest, sample, _with_leaves(valid_vectors, length, forest.leaves_of)
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    block_rows: int = 1024,
    trees_per_pass: int = 2,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    ``queries`` has the same columns and validity rules as the indexed table. Queries that share an
    id count as one, and rows with the query's own id are excluded. ``score`` is the exact distance
    in double precision; ranks start at 1 and ties go to the smaller id. ``recall`` is the target
    fraction of true neighbours to find. A task compares about ``block_rows`` queries against as
    many rows at a time, regardless of leaf size.

    Each tree requires its own shuffle of the vectors. ``trees_per_pass`` limits how many trees have
    shuffle data on disk at a time and does not affect the result.
    """
    length = index.sample.shape[1]
    n_probes = index.forest.visits_for_recall(index.sample, k, recall, _TRIALS)
    queries = _filter_valid_vectors(queries).filter(size("embedding") == length)
    queries = _with_leaves(
        queries, length, partial(index.forest.first_leaves, count=n_probes)
    )

    tiles = _assign_tiles(index.rows, queries, block_rows)
    n_trees, width = index.forest.levels.shape

    def search_trees(first_tree: int) -> DataFrame:
        in_pass = col("leaf").between(
            first_tree * width, (first_tree + trees_per_pass) * width - 1
        )
        pass_tiles = tiles.filter(in_pass).drop("leaf")
        rerank = partial(_rerank, length, k)
        schema = "query_id bigint, vec_id bigint, score double"
        return _rank_neighbours(
            map_groups(pass_tiles, "tile", rerank, schema, piece_bytes=8 << 20), k
        )

    passes = (partial(search_trees, tree) for tree in range(0, n_trees, trees_per_pass))
    return _rank_neighbours(
        union_all(
            materialize_result(tiles.sparkSession, run_pass) for run_pass in passes
        ),
        k,
    )


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        candidates.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr("CAST(vec_id AS bigint) AS vec_id", "embedding").filter(
        """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(x) < double('infinity'))"""
    )


def _to_matrix(embeddings: pa.Array, length: int) -> np.ndarray:
    return flatten_lists(embeddings)[0].astype(np.float64).reshape(-1, length)


def _with_leaves(
    vectors: DataFrame, length: int, find_leaves: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    def assign_leaves(rows: pa.RecordBatch) -> list:
        leaves = find_leaves(_to_matrix(rows["embedding"], length))
        return [*rows.columns, to_list_array(*flatten_matrix(leaves))]

    schema = vectors.withColumn("leaves", lit(None).cast("array<int>")).schema
    return materialize(map_batches(vectors, assign_leaves, schema))


def _assign_tiles(rows: DataFrame, queries: DataFrame, block_rows: int) -> DataFrame:
    """Replicate rows and queries into one ``tile`` per (leaf, row block, query block)."""
    combined = rows.withColumn("is_query", lit(False))
    combined = combined.unionByName(queries.withColumn("is_query", lit(True)))
    exploded = combined.select(
        "is_query", "vec_id", "embedding", explode("leaves").alias("leaf")
    )
    block_counts = exploded.groupBy("leaf").agg(
        ceil(count_if("is_query") / block_rows).alias("query_blocks"),
        ceil(count_if(~col("is_query")) / block_rows).alias("row_blocks"),
    )
    block_counts = materialize(
        block_counts.filter("query_blocks > 0 AND row_blocks > 0")
    )
    block_pairs = lookup(
        exploded, block_counts, "leaf", "inner", hot_in="rows"
    ).selectExpr(
        "*",
        "pmod(xxhash64(vec_id, embedding), IF(is_query, query_blocks, row_blocks)) AS own",
        "explode(sequence(0L, IF(is_query, row_blocks, query_blocks) - 1)) AS other",
    )
    tile_expr = (
        "IF(is_query, xxhash64(leaf, own, other), xxhash64(leaf, other, own)) AS tile"
    )
    return block_pairs.selectExpr("leaf", tile_expr, "is_query", "vec_id", "embedding")


def _rerank(length: int, k: int, rows: pa.RecordBatch) -> list:
    """Return each query's ``k`` nearest rows within a batch of complete tiles."""
    vectors = _to_matrix(rows["embedding"], length)
    ids = rows["vec_id"].to_numpy()
    is_query = rows["is_query"].to_numpy(zero_copy_only=False)
    results = []
    for start, end in pairwise(run_offsets(rows["tile"].to_numpy())):
        indices = np.arange(start, end)
        queries = indices[is_query[indices]]
        candidates = indices[~is_query[indices]]
        if len(queries) and len(candidates):
            results.append(_nearest_in_tile(vectors, ids, queries, candidates, k))
    return (
        _top_k_per_query(*map(np.concatenate, zip(*results)), k)
        if results
        else [[], [], []]
    )


def _nearest_in_tile(
    vectors: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> list[np.ndarray]:
    """Prune candidates using distance bounds from one matrix product; score the rest exactly."""
    left = vectors[queries]
    right = vectors[candidates]
    sq_norm_sum = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(axis=1)
    approx_sq_dist = sq_norm_sum - 2 * left @ right.T
    error = sq_norm_sum * _ROUNDING_TOLERANCE
    kth = min(
        len(candidates) - 1, k + len(candidates) - len(np.unique(ids[candidates]))
    )
    upper_bound = np.partition(approx_sq_dist + error, kth, axis=1)[:, kth, None]
    is_pruned = (approx_sq_dist - error > upper_bound) | (
        ids[queries, None] == ids[candidates]
    )
    query_idx, candidate_idx = np.nonzero(~is_pruned)
    sq_dist = np.zeros(len(query_idx))
    for dim in range(vectors.shape[1]):
        sq_dist += np.square(left[query_idx, dim] - right[candidate_idx, dim])
    return _top_k_per_query(
        ids[queries[query_idx]], ids[candidates[candidate_idx]], np.sqrt(sq_dist), k
    )


def _top_k_per_query(
    queries: np.ndarray, rows: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return the ``k`` nearest distinct rows for each query."""
    order = np.lexsort((scores, rows, queries))
    order = order[run_start_mask(queries[order], rows[order])]
    order = order[np.lexsort((scores[order], queries[order]))]
    _, rank = ragged_indices(np.diff(run_offsets(queries[order])))
    return [column[order[rank < k]] for column in (queries, rows, scores)]
