"""Tests for the toxicity classifier chain, including accuracy on held-out documents."""

import random

import numpy as np
import pyarrow as pa

from smelthouse.llm import classifier_chain, jobs, toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, create_df, sample_folder

LABELS_SCHEMA = "doc_id bigint, insult int, toxic int"


def generate_synthetic_corpus(size: int) -> tuple[list[tuple], list[tuple]]:
    """Return documents and their labels, using the invented word "grobnik" as a placeholder insult."""
    rows = [
        (n, generate_text(n, 60) + " Grobnik, grobnik!" * (n % 4 == 0))
        for n in range(size)
    ]
    return rows, [(n, int(n % 4 == 0), int(n % 4 == 0)) for n in range(size)]


def test_held_out_recall_and_false_positive_rate(spark):
    data_dir = sample_folder("sf0.1")
    docs_df = jobs.read_corpus_table(spark, data_dir, "documents")
    model = jobs.toxicity_model(spark, docs_df.filter("doc_id % 3 != 0"), data_dir)
    scores_df = toxicity.score(docs_df.filter("doc_id % 3 = 0"), model)
    flagged_ids = {row.doc_id for row in scores_df.filter("p_toxic > 0.5").collect()}
    held_out = [
        row
        for row in read_sample_rows("sf0.1", "labels", "doc_id", "toxic")
        if row[0] % 3 == 0
    ]
    true_positives = [
        doc_id in flagged_ids for doc_id, is_toxic in held_out if is_toxic
    ]
    false_positives = [
        doc_id in flagged_ids for doc_id, is_toxic in held_out if not is_toxic
    ]
    assert np.mean(true_positives) >= 0.9 and np.mean(false_positives) <= 0.005


def test_chaining_improves_accuracy_of_sparsely_labeled_category():
    rng = random.Random(0)
    insults = [f" {rng.randrange(40)}grob" * 3 * (n % 2) for n in range(2400)]
    texts = pa.array(
        [generate_text(n, 30) + insult for n, insult in enumerate(insults)]
    )
    y_true = np.arange(2000.0) % 2
    y_partial = np.where(np.arange(2000) < 30, y_true, np.nan)
    x_train = toxicity.extract_term_features(texts[:2000])
    x_test = toxicity.extract_term_features(texts[2000:])

    def compute_accuracy(*labels):
        chain = classifier_chain.fit(
            x_train, np.array(labels), np.arange(2000) // 2 % 4
        )
        return np.mean(
            (classifier_chain.predict(chain, x_test)[-1] > 0.5) == y_true[:400]
        )

    assert (
        compute_accuracy(y_true, y_partial) > 0.98 and compute_accuracy(y_partial) < 0.7
    )


def test_downstream_classifiers_train_on_out_of_fold_probabilities(monkeypatch):
    original_fit_link = classifier_chain._fit_link
    captured_probs = []

    def spy_fit_link(features, upstream_probs, *args):
        captured_probs[:] = upstream_probs
        return original_fit_link(features, upstream_probs, *args)

    monkeypatch.setattr(classifier_chain, "_fit_link", spy_fit_link)
    y_true = np.arange(400.0) % 2
    folds = np.arange(400) // 100
    # Each fold has a unique predictive term, which only a model trained on that fold could learn.
    texts = pa.array(
        [f"text {f'w{fold}' * int(label)}" for label, fold in zip(y_true, folds)]
    )
    classifier_chain.fit(
        toxicity.extract_term_features(texts), np.array([y_true, y_true]), folds
    )
    assert captured_probs[0][y_true == 1].max() < 0.5


def test_handles_edge_case_documents_and_labels(shuffling_spark):
    rows, labels = generate_synthetic_corpus(120)
    labels += [labels[0], (4, 0, None), (None, 1, 1), (5000, 1, 1), (200, None, None)]
    non_toxic_rows = [
        *enumerate(EDGE_CASE_TEXTS, 200),
        (None, "fine"),
        rows[1],
        (300, generate_text(0, 200_000)),
    ]
    docs_df = create_documents_df(
        shuffling_spark, [*rows, *non_toxic_rows, (None, rows[0][1])]
    )
    model = toxicity.train(
        docs_df, create_df(shuffling_spark, labels, LABELS_SCHEMA), ["insult", "toxic"]
    )
    filtered_df = toxicity.drop_toxic(docs_df, model, ["toxic"])
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [row for row in rows if row[0] % 4] + non_toxic_rows,
    )
    assert (
        toxicity.score(docs_df, model).filter("p_insult BETWEEN 0 AND 1").count()
        == docs_df.count()
    )


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        classifier_chain,
        "fit",
        lambda examples, **_: sample_sizes.append(examples.size),
    )
    docs_df = create_documents_df(spark, [(n, "ten bytes.") for n in range(100)])
    labels_df = create_df(spark, generate_synthetic_corpus(200)[1], LABELS_SCHEMA)
    toxicity.train(docs_df, labels_df, ["toxic"], max_examples=30)
    toxicity.train(docs_df, labels_df, ["toxic"], max_example_bytes=205)
    assert sample_sizes == [30, 20]


def test_train_and_score_handle_empty_input(spark):
    model = toxicity.train(
        create_documents_df(spark, []),
        create_df(spark, [], LABELS_SCHEMA),
        ["insult", "toxic"],
    )
    assert toxicity.score(create_documents_df(spark, []), model).collect() == []
    assert_same_rows(
        toxicity.score(create_documents_df(spark, [(1, "text")]), model),
        [(1, 0.5, 0.5)],
    )


def test_toxicity_job_scores_every_document(spark):
    scores = jobs.toxicity_scores(spark, sample_folder("sf0.01")).collect()
    assert len(scores) == 1000 and 50 < sum(row.toxic for row in scores) < 200
