"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from smelthouse.llm import jobs, near_duplicates, shingles
from smelthouse.llm.near_duplicates import (
    SimilarityConfig,
    find_duplicate_groups,
    deduplicate_documents,
)
from smelthouse.llm.shingles import (
    find_component_roots,
    compute_minhash_signatures,
    build_shingle_sets,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, sample_folder


def test_minhash_estimates_jaccard_similarity():
    texts = [
        text
        for n in range(200)
        for text in (
            generate_text(n, 200),
            replace_random_words(generate_text(n, 200), n, 4),
        )
    ]
    signatures = compute_minhash_signatures(*build_shingle_sets(pa.array(texts), 5))
    sets = list(map(brute_force.shingles, texts))
    exact_jaccard = np.array(
        [len(a & b) / len(a | b) for a, b in zip(sets[::2], sets[1::2])]
    )
    errors = (signatures[::2] == signatures[1::2]).mean(axis=1) - exact_jaccard
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.045


def test_compares_sets_in_blocks_above_matrix_size_limit(monkeypatch):
    monkeypatch.setattr(shingles, "_MATRIX_CELLS", 100)
    rows = list(
        enumerate(
            replace_random_words(generate_text(n % 3, 120), n, 1 + n % 2)
            for n in range(20)
        )
    )
    hashes, offsets = build_shingle_sets(pa.array(text for _, text in rows), 5)
    roots = find_component_roots(hashes, np.diff(offsets), Fraction(4, 5))
    assert roots.tolist() == [
        row[2] for row in brute_force.find_near_duplicate_groups(rows, 80)
    ]


def test_lower_thresholds_and_higher_recall_require_more_trees():
    assert SimilarityConfig(1.0).trees() == 1
    assert (
        SimilarityConfig(0.85, recall=0.9).trees()
        < SimilarityConfig(0.85).trees()
        < SimilarityConfig(0.8).trees()
    )


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(shuffling_spark):
    words = [f"w{n}" for n in range(104)]
    chain = [generate_text(1, 200)]
    for seed in range(10):
        chain.append(replace_random_words(chain[-1], seed, 2))
    long_text = generate_text(2, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        *chain,
        long_text,
        replace_random_words(long_text, 0, 50),
    ]
    texts += [" ".join(words), " ".join(words[:89]), " ".join(words[16:])]
    rows = list(enumerate(texts, -5))
    expected = brute_force.find_near_duplicate_groups(rows, 85)
    assert [row[3] for row in expected[-3:]] == [True, False, True]
    assert_same_rows(
        find_duplicate_groups(
            create_documents_df(shuffling_spark, rows), SimilarityConfig(0.85)
        ),
        expected,
    )


@pytest.mark.parametrize("stray_blocks", [0, 1000], ids=["branching", "in blocks"])
def test_oversized_nodes_preserve_connected_components(
    spark, monkeypatch, stray_blocks
):
    monkeypatch.setattr(near_duplicates, "_STRAY_BLOCKS", stray_blocks)
    similar = [
        replace_random_words(generate_text(1, 300), seed, 1) for seed in range(60)
    ]
    less_similar = [
        replace_random_words(generate_text(2, 150), seed, 3) for seed in range(80)
    ]
    variants = [
        replace_random_words(text, 1000 + seed, 1)
        for seed, text in enumerate(less_similar[:30])
    ]
    rows = list(enumerate([*less_similar, *similar, *variants, *[similar[0]] * 50]))
    actual = find_duplicate_groups(
        create_documents_df(spark, rows), SimilarityConfig(0.85, node_size=4)
    )
    assert_same_rows(actual, brute_force.find_near_duplicate_groups(rows, 85))


def test_handles_duplicate_and_null_ids(spark):
    text = generate_text(1, 50)
    docs = create_documents_df(
        spark, [(1, text), (1, text), (1, None), (2, text), (None, text), (3, None)]
    )
    expected = [
        (1, 46, 1, True),
        (2, 46, 1, False),
        (None, 46, None, True),
        (3, 0, 3, True),
    ]
    assert_same_rows(find_duplicate_groups(docs), expected)
    deduplicated = deduplicate_documents(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"), [(1, text), (None, text), (3, None)]
    )


def test_handles_empty_input(spark):
    assert deduplicate_documents(create_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark):
    expected = brute_force.find_near_duplicate_groups(
        read_sample_rows("sf0.01", "documents", "doc_id", "text"), 85
    )
    assert_same_rows(
        jobs.near_duplicate_groups(spark, sample_folder("sf0.01")), expected
    )
