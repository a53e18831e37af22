"""Tests that each corpus pipeline stage correctly processes the previous stage's output."""

import pytest

import corpus_pipeline
from smelthouse.llm import jobs
from smelthouse.storage.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, create_df, sample_folder


def test_each_stage_on_sample_data(spark, library_ids):
    folder = sample_folder("sf0.01")
    tables = [jobs.read_corpus_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], folder)))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    non_toxic, doc_deduped, span_deduped, mixed = (
        docs.select("doc_id", "text").collect() for docs in tables[1:5]
    )

    labels = read_sample_rows("sf0.01", "labels", "doc_id", "toxic")
    misclassified = [
        doc_id for doc_id, is_toxic in labels if is_toxic == (doc_id in dict(non_toxic))
    ]
    assert len(misclassified) <= 0.03 * len(labels)
    assert dict(doc_deduped).keys() == {
        row[0]
        for row in brute_force.find_near_duplicate_groups(non_toxic, 80)
        if row[3]
    }
    expected = brute_force.remove_repeated_spans(doc_deduped, 100)
    assert_same_rows(
        span_deduped, [(row[0], row[3].decode(errors="ignore")) for row in expected]
    )
    assert tables[3].filter("n_chars != length(text)").isEmpty()
    words_before, words_after = (
        sum(len(brute_force.split_words(row.text)) for row in rows)
        for rows in (span_deduped, mixed)
    )
    assert set(mixed) < set(span_deduped) and words_after == pytest.approx(
        1.5 * words_before, rel=0.02
    )
    expected = [(doc_id, library_ids(text)) for doc_id, text in mixed]
    assert_same_rows(tables[-1].select("doc_id", "token_ids"), expected)


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, generate_text(1, 50_000)]], ids=["empty", "odd"]
)
def test_pipeline_runs_end_to_end(spark, tmp_path, texts):
    rows = [(n or None, text, None, None, None) for n, text in enumerate(texts)] * 2
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    create_documents_df(spark, rows, schema).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = create_df(spark, [(3, None, 0)], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in encoded.collect()} == {row[0] for row in rows}
