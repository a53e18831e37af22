"""Tests that packed joins, which shuffle rows as compressed columnar chunks, match plain joins."""

from datetime import date
from random import Random

import pytest

from smelthouse.operators import packed_join as packing
from smelthouse.operators.grouped_lookup import lookup_partitioned_by_group
from smelthouse.operators.joins import lookup
from smelthouse.operators.packed_join import packed_join, should_use_packed_join
from tests.support import assert_same_rows, create_df
from tests.write_plans import (
    create_packing_session,
    get_physical_plan,
    count_unpacked_shuffles,
)


@pytest.fixture
def tiny_chunks(monkeypatch):
    monkeypatch.setattr(packing, "_CHUNK_BYTES", 200)
    monkeypatch.setattr(packing, "_BATCH_ROWS", 7)


def make_join_inputs(spark, copies: int = 2):
    """Return left and right DataFrames with null, hot, duplicate and unmatched join keys."""
    session = create_packing_session(spark, task_rows=100)
    rng = Random(4)
    groups = [None, -1, 0, 63, 64, 24_000]
    texts = [None, "", "é "]
    left_rows = [
        (rng.choice(groups), rng.choice([None, 1, 1, 3, n]), rng.choice(texts))
        for n in range(300)
    ]
    right_rows = [(n, 2**62 + n, date(1 + n, 1, 1)) for n in range(100)]
    right_rows += [(1, None, None), (None, 0, None)] + [(3, 7, date.max)] * copies
    left_df = create_df(session, left_rows, "g int, k long, l string")
    return left_df, create_df(session, right_rows, "k long, r long, d date")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_packed_join_matches_plain_join(spark, tiny_chunks, how):
    left_df, right_df = make_join_inputs(spark, copies=20)
    right_df = right_df.withColumn("k", right_df.k.cast("int"))
    assert_same_rows(
        packed_join(left_df, right_df, ["k"], how, 3), left_df.join(right_df, "k", how)
    )


def test_distinct_rows_deduplicates_across_chunks(spark, tiny_chunks):
    left_df, right_df = make_join_inputs(spark)
    joined_df = packed_join(left_df, right_df, ["k"], "left", 3, distinct_rows=True)
    assert_same_rows(joined_df, left_df.distinct().join(right_df, "k", "left"))


def test_packed_join_handles_empty_input_on_either_side(spark):
    left_df, right_df = make_join_inputs(spark)
    for left, right in [(left_df, right_df.limit(0)), (left_df.limit(0), right_df)]:
        assert_same_rows(
            packed_join(left, right, ["k"], "left", 2), left.join(right, "k", "left")
        )


def test_packing_is_skipped_for_small_inputs_and_tiny_blocks(spark):
    assert [should_use_packed_join(spark, 10**power) for power in (5, 8, 11)] == [
        False,
        True,
        False,
    ]


def test_packed_grouped_lookup_matches_plain_join(spark):
    left_df, right_df = make_join_inputs(spark)
    joined_df = lookup_partitioned_by_group(left_df, right_df, "k", "g")
    assert count_unpacked_shuffles(get_physical_plan(joined_df), "k") == 0
    assert_same_rows(
        joined_df,
        left_df.join(right_df, "k", "left").select(*left_df.columns, "r", "d"),
    )


@pytest.mark.parametrize("copies", [2, 200])
def test_packed_lookup_matches_plain_join(spark, copies):
    left_df, right_df = make_join_inputs(spark, copies)
    joined_df = lookup(left_df, right_df, "k", packed=True)
    assert count_unpacked_shuffles(get_physical_plan(joined_df), "k") == 0
    assert_same_rows(joined_df, left_df.join(right_df, "k", "left"))
