"""Tests for repeated-span removal against a brute-force sliding-window reference."""

from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smelthouse.llm import jobs
from smelthouse.llm.arrays import flatten_bytes
from smelthouse.llm.repeats import find_repeats, remove_repeats
from smelthouse.llm.suffixes import bucket_pointers, split_window_runs
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, sample_folder

TEXTS = st.lists(
    st.text("ab\0", max_size=60) | st.integers(0, 300).map("a".__mul__), min_size=1
)


def extract_windows(data, offsets, size) -> dict[int, bytes]:
    starts = (
        n
        for begin, end in zip(offsets, offsets[1:])
        for n in range(begin, end - size + 1)
    )
    return {start: data[start : start + size].tobytes() for start in starts}


@given(TEXTS, st.integers(1, 40))
@settings(deadline=None, database=None)
def test_bucket_pointers_preserve_lexicographic_order(texts, depth):
    data, offsets = flatten_bytes(pa.array(texts))
    pointers = bucket_pointers(data, offsets, depth)
    windows = extract_windows(data, offsets, depth)
    pairs = sorted({(window, pointers[start]) for start, window in windows.items()})
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))


@given(TEXTS, st.integers(1, 12), st.integers(0, 20))
@settings(deadline=None, database=None)
def test_runs_cover_all_windows_and_duplicates_share_multi_run_bucket(
    texts, ngram_size, extra_bytes
):
    data, offsets = flatten_bytes(pa.array(texts))
    windows = extract_windows(data, offsets, ngram_size + extra_bytes)
    runs = list(
        zip(*split_window_runs(data, offsets, ngram_size + extra_bytes, ngram_size))
    )
    assignments = [
        (start + n, bucket) for bucket, start, count in runs for n in range(count)
    ]
    assert [start for start, _ in assignments] == list(windows)
    occurrences = Counter(windows.values())
    bucket_sizes = Counter(bucket for bucket, *_ in runs)
    assert len({(windows[start], bucket) for start, bucket in assignments}) == len(
        occurrences
    )
    assert all(
        bucket_sizes[bucket] > 1
        for start, bucket in assignments
        if occurrences[windows[start]] > 1
    )


@pytest.mark.parametrize("min_bytes, bucket_runs", [(100, 4096), (100, 2), (7, 16)])
def test_find_repeats_matches_brute_force_on_edge_cases(
    shuffling_spark, min_bytes, bucket_runs
):
    passage = generate_text(1, 60)
    digits = "".join(map(str, range(100, 200)))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[passage] * 20,
        generate_text(2, 30_000) * 2,
        "xyz" * 50,
        "q" * 101,
    ]
    texts += [
        generate_text(n, 20) + passage[: 40 + 9 * n] + generate_text(-n, 20)
        for n in range(3, 30)
    ]
    texts += [
        replace_random_words(passage, 0, 2),
        digits,
        f"<{digits[:100]}>",
        f"<{digits[150:249]}>",
    ]
    rows = [(1000 - 7 * n if n % 2 else n - 9, text) for n, text in enumerate(texts)]
    repeats_df = find_repeats(
        create_documents_df(shuffling_spark, rows), min_bytes, bucket_runs
    )
    assert_same_rows(repeats_df, brute_force.remove_repeated_spans(rows, min_bytes))


def test_remove_repeats_preserves_schema_and_utf8_boundaries(spark):
    rows = [
        (1, "0123456789é"),
        (2, "a0123456789èb"),
        (2, None),
        (3, None),
        (4, "0123456789"),
    ]
    docs_df = create_documents_df(spark, [*rows, rows[0], (None, "0123456789")])
    deduplicated_df = remove_repeats(docs_df, min_bytes=10)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [rows[0], (2, "ab"), (3, None), (4, ""), (None, "0123456789")]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_find_repeats_handles_empty_input(spark):
    assert find_repeats(create_documents_df(spark, [])).collect() == []


def test_repeated_spans_job_matches_brute_force(spark):
    rows = read_sample_rows("sf0.01", "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force.remove_repeated_spans(
            rows, 100
        )
    ]
    assert_same_rows(jobs.repeated_spans(spark, sample_folder("sf0.01")), expected)
