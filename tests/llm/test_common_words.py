"""Tests that the most frequent words match exact counts regardless of sampling."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from smelthouse.llm.common_words import find_top_words
from tests.llm.corpus import create_documents_df, generate_text

SCHEMA = "lang string, text string"


def compute_expected_word_counts(rows, top_k: int) -> dict:
    counts = defaultdict(Counter)
    for lang, text in rows:
        for word in text.split() if lang and text else ():
            counts[lang][word] += 1
    return {
        lang: (
            words.total(),
            sorted(words.items(), key=lambda pair: (-pair[1], pair[0]))[:top_k],
        )
        for lang, words in counts.items()
    }


def collect_by_language(df) -> dict:
    return {
        lang: (n, [entry[1:] for entry in top_words])
        for lang, n, top_words in df.collect()
    }


@pytest.mark.parametrize("sample_share", [0.0, 0.3, 1.0])
def test_counts_are_exact_for_any_sample_fraction(shuffling_spark, sample_share):
    rows = [("xx", generate_text(seed, 200)) for seed in range(12)]
    rows += [("tied", "d c\tb\né a f e")] * 2
    rows += [("few", "one"), ("blank", " \n"), ("xx", None), (None, "nobody's words")]
    actual = find_top_words(
        create_documents_df(shuffling_spark, rows, SCHEMA), 5, sample_share
    )
    assert collect_by_language(actual) == compute_expected_word_counts(rows, 5)


def test_ranking_and_tie_breaking_include_unsampled_words(spark, monkeypatch):
    rows = [("xx", "seen seen seen too too"), ("xx", "missed " * 4 + "also " * 3)]
    docs = create_documents_df(spark, rows, SCHEMA)
    is_first_row = col("text") == rows[0][1]
    monkeypatch.setattr(
        type(docs), "sample", lambda df, *_, **__: df.filter(is_first_row)
    )
    assert collect_by_language(find_top_words(docs, 2)) == {
        "xx": (12, [("missed", 4), ("also", 3)])
    }
