"""Tests that targets match hand-computed water-filling and that the source mix meets them."""

from collections import Counter

import pytest

from smelthouse.llm import jobs
from smelthouse.llm.mixing import Recipe, allocate_copies, mix
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, read_sample_rows
from tests.support import assert_same_rows, sample_folder

SCHEMA = "doc_id bigint, text string, source string"


def make_source_documents(**sizes: int) -> list[tuple]:
    """Build two-word documents that add up to the given word count per source."""
    names = [name for name, size in sizes.items() for _ in range(size // 2)]
    return [
        (n, "two words", None if name == "null" else name)
        for n, name in enumerate(names)
    ]


def assert_near_targets(rows):
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        allocated_words = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(allocated_words - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
    assert all(0 <= row.copies <= 2 for row in rows)


def test_redistributes_excess_until_no_source_exceeds_cap(shuffling_spark):
    # Z, a, é and null split 9000 words with weights 3, 1, 2 and 3. Z is capped first, at 200. That
    # raises é from 2000 to 2933, above its cap of 2400. The remaining 6400 words are split 1:3.
    docs = create_documents_df(
        shuffling_spark, make_source_documents(null=2700, é=1200, a=2000, Z=100), SCHEMA
    )
    rows = allocate_copies(docs, jobs.RECIPE).collect()
    targets = {row.source: row.target for row in rows}
    assert targets == pytest.approx({"Z": 200, "a": 1600, "é": 2400, None: 4800})
    assert_near_targets(rows)


def test_mix_depends_on_named_weights_and_seed_but_not_partitioning(spark):
    docs = create_documents_df(
        spark, make_source_documents(a=200, b=200, null=200), SCHEMA
    )
    recipe = Recipe({"a": 1, None: 3}, volume=0.5)
    mixed = mix(docs, recipe)
    assert mixed.columns == docs.columns
    assert Counter(row.source for row in mixed.collect()) == {"a": 38, None: 113}
    assert_same_rows(mix(docs.repartition(7), recipe), mixed)
    reseeded = mix(docs, Recipe(recipe.weights, volume=0.5, seed=1))
    assert Counter(reseeded.collect()) != Counter(mixed.collect())


def test_handles_edge_cases_and_volume_exceeding_all_caps(spark):
    rows = [
        (n, text, "odd") for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 300_000])
    ]
    rows += [rows[3], (None, "no id", "odd"), (20, None, "wordless")]
    actual = allocate_copies(
        create_documents_df(spark, rows, SCHEMA), Recipe([1], volume=9)
    )
    expected = [
        (n, len(brute_force.split_words(text)), 2 * (name == "odd"))
        for n, text, name in rows
    ]
    assert_same_rows(actual.select("doc_id", "size", "copies"), expected)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix(create_documents_df(spark, [], SCHEMA), jobs.RECIPE).collect() == []
    with pytest.raises(ValueError):
        Recipe([1, -1])


def test_job_meets_targets_on_sample_data(spark):
    sizes = Counter()
    for source, text in read_sample_rows("sf0.01", "documents", "source", "text"):
        sizes[source] += len(brute_force.split_words(text))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(sizes))}
    budget, targets = 1.5 * sizes.total(), {}
    for source in sorted(sizes, key=lambda source: sizes[source] / weights[source]):
        targets[source] = min(
            2 * sizes[source], budget * weights[source] / sum(weights.values())
        )
        budget -= targets[source]
        del weights[source]

    rows = jobs.source_mix(spark, sample_folder("sf0.01")).collect()
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert {row.source: row.source_size for row in rows} == sizes
    assert len(rows) == 1000 and all(row.taken == row.size * row.copies for row in rows)
    assert_near_targets(rows)
