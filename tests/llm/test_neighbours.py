"""Tests that approximate nearest neighbour search reaches 90% recall with exact distances."""

import math

import numpy as np
import pytest

from smelthouse.llm import jobs
from smelthouse.llm.forest import Forest
from smelthouse.llm.neighbours import build_index, search
from tests.llm.corpus import create_documents_df, read_sample_rows
from tests.support import assert_same_rows, sample_folder

SCHEMA = "vec_id bigint, embedding array<float>"


def find_exact_neighbours(rows, query_ids, k=10) -> list[tuple]:
    vectors = dict(rows)
    neighbours = []
    for query_id in query_ids:
        candidates = (
            (math.dist(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        )
        neighbours += [
            (query_id, rank, n, d)
            for rank, (d, n) in enumerate(sorted(candidates)[:k], 1)
        ]
    return neighbours


def test_search_starts_at_query_leaves_and_visits_each_leaf_once():
    sample = np.random.default_rng(0).normal(size=(400, 8))
    forest = Forest.fit(sample, trees=3, depth=4, seed=0)
    visit_order = list(forest.search(sample[0] + 0.01))
    assert visit_order[:3] == forest.leaves_of(sample[:1] + 0.01)[0].tolist()
    assert sorted(visit_order) == list(range(3 * 16))


def test_clustered_vectors_require_few_leaf_visits():
    rng = np.random.default_rng(0)
    sample = rng.choice(rng.normal(size=(100, 32)), 4000) + rng.normal(
        0, 0.05, (4000, 32)
    )
    forest = Forest.fit(sample, trees=8, depth=6, seed=0)
    assert forest.visits_for_recall(sample, k=10, recall=0.98, trials=100) <= 16


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_and_scores_on_sample_data(spark, scale):
    rows = read_sample_rows(scale, "embeddings", "vec_id", "embedding")
    expected = find_exact_neighbours(rows, [n for n, _ in rows if n % 100 == 0])
    actual = jobs.nearest_neighbours(spark, sample_folder(scale)).collect()
    vectors = dict(rows)
    hits = {(row[0], row[2]) for row in expected} & {
        (row.query_id, row.vec_id) for row in actual
    }
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    for row in actual:
        assert row.score == pytest.approx(
            math.dist(vectors[row[0]], vectors[row[2]]), rel=1e-14
        )


def test_splits_duplicate_vectors_into_blocks_and_breaks_ties_by_id(shuffling_spark):
    random_vectors = np.random.default_rng(0).integers(2, 50, (200, 3)).tolist()
    rows = [
        (n, [1, 1, 1] if n % 3 == 0 else vector)
        for n, vector in enumerate(random_vectors)
    ]
    vectors = create_documents_df(shuffling_spark, rows, SCHEMA)
    index = build_index(vectors, leaf_rows=16, sample_rows=64)
    actual = search(index, vectors.filter("vec_id % 15 = 0"), block_rows=8)
    assert index.rows.count() == 200 and len(index.sample) == 64
    assert_same_rows(actual, find_exact_neighbours(rows, range(0, 200, 15)))


def test_multi_pass_search_matches_single_pass(spark):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(600, 12)).tolist()))
    vectors = create_documents_df(spark, rows, SCHEMA)
    index = build_index(vectors, trees=5, leaf_rows=16)
    queries = vectors.filter("vec_id < 40")
    single_pass, multi_pass = (
        search(index, queries, recall=0.5, trees_per_pass=n) for n in (5, 2)
    )
    assert single_pass.count() == 400
    assert_same_rows(multi_pass, single_pass)


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    valid_rows = [(0, [1, 0]), (1, [0, 1]), (2, [4, 4])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, -math.inf],
        [1, 2, 3],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        valid_rows[1],
        (2, [9, 9]),
        (None, [1, 1]),
        *enumerate(invalid_vectors, 3),
    ]
    vectors = create_documents_df(spark, rows, SCHEMA)
    actual = search(build_index(vectors), vectors.filter("vec_id IS DISTINCT FROM 2"))
    assert_same_rows(actual, find_exact_neighbours(valid_rows, [0, 1]))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    vectors = create_documents_df(spark, rows, SCHEMA)
    assert search(build_index(vectors), vectors).collect() == []
