"""Tests quality metrics against SQL and hand-computed values, and filtering against labels."""

import math
from collections import Counter

import duckdb
import pytest

from smelthouse import plain_sql
from smelthouse.llm import jobs
from smelthouse.llm.quality import evaluate_quality, build_language_references
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, sample_folder

SCHEMA = "doc_id bigint, text string, lang string"


def assert_base_measures(scored, docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        expected = connection.sql(plain_sql.build_statement("base_quality_measures"))
        assert_same_rows(scored.select(expected.columns), expected.fetchall())


def jensen_shannon_distance(counts, other_counts) -> float:
    def entropy(probs):
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    p, q = (
        [count / sum(histogram) for count in histogram]
        for histogram in (counts, other_counts)
    )
    return math.sqrt(
        entropy((a + b) / 2 for a, b in zip(p, q)) - (entropy(p) + entropy(q)) / 2
    )


def test_metrics_match_hand_computed_values(spark):
    rows = [
        (1, "a b c d e f\n \nx #é|\n \na b c d e f\n", "en"),
        (None, "a a a a a a", None),
    ]
    docs = create_documents_df(spark, [*rows, rows[0], (2, None, "en")], SCHEMA)
    counts = [*[(1, 14, 16, 2, 1, 12)] * 2, (None, 6, 6, 0, 0, 6), (2, 0, 0, 0, 0, 0)]
    expected = [(*row, True, False, None, None) for row in counts]
    assert_same_rows(evaluate_quality(docs, build_language_references(docs)), expected)


def test_edge_case_and_long_texts_match_plain_sql(shuffling_spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        generate_text(2, 20_000) * 2,
        "\n".join("aab" * 9),
    ]
    docs = create_documents_df(
        shuffling_spark, [(n, text, "xx") for n, text in enumerate(texts)], SCHEMA
    )
    assert_base_measures(evaluate_quality(docs, build_language_references(docs)), docs)


def test_distance_filters_apply_only_with_sufficient_data(spark):
    corpus = [generate_text(seed, 400) for seed in range(10)]
    reference_docs = create_documents_df(
        spark, [(0, text, "xx") for text in corpus] + [(0, "rare", "yy")], SCHEMA
    )
    typical = generate_text(10, 400) + " OK 12 ... @"
    uppercase = generate_text(11, 400).upper()
    out_of_vocab = " ".join(f"{word}q" for word in generate_text(12, 400).split())
    rows = [
        (typical, "xx"),
        (uppercase, "xx"),
        (out_of_vocab, "xx"),
        (uppercase[:99], "xx"),
    ]
    rows += [(uppercase, "yy"), (uppercase, None)]
    docs = create_documents_df(spark, [(n, *row) for n, row in enumerate(rows)], SCHEMA)
    scored = sorted(
        evaluate_quality(
            docs, build_language_references(reference_docs, common_words=10)
        ).collect()
    )
    assert [row.kept for row in scored] == [True, False, False, True, True, True]

    reference_counts = Counter(" ".join(corpus).split())
    doc_counts = Counter(typical.split())
    top_words = [word for word, _ in reference_counts.most_common(10)]
    histograms = [
        [
            *(counts[word] for word in top_words),
            counts.total() - sum(counts[word] for word in top_words),
        ]
        for counts in (doc_counts, reference_counts)
    ]
    assert scored[0].word_distance == pytest.approx(
        jensen_shannon_distance(*histograms)
    )
    char_class_counts = [len(typical) - 8, 2, 2, 3, 1]
    assert scored[0].char_distance == pytest.approx(
        jensen_shannon_distance(char_class_counts, [1, 0, 0, 0, 0])
    )


def test_handles_empty_input(spark):
    docs = create_documents_df(spark, [], SCHEMA)
    assert evaluate_quality(docs, build_language_references(docs)).collect() == []


def test_job_uses_no_python_udfs_and_agrees_with_labels(spark):
    folder = sample_folder("sf0.01")
    scored = jobs.quality_verdicts(spark, folder)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))
    assert_base_measures(scored, jobs.read_corpus_table(spark, folder, "documents"))

    results = {row.doc_id: row for row in scored.collect()}
    labels = read_sample_rows("sf0.01", "labels", "doc_id", "quality")
    high_quality_kept = [
        results[n].kept
        for n, is_good in labels
        if is_good and not results[n].base_failed
    ]
    low_quality_kept = [results[n].kept for n, is_good in labels if not is_good]
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.2 * len(low_quality_kept)
