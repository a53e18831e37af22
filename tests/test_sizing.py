"""Tests that task count scales with key cardinality while task size stays bounded."""

import pytest
from pyspark.sql.functions import spark_partition_id

from smelthouse.operators import item_pairs
from smelthouse.operators.sizing import TASK_ROWS_SETTING, sum_by_key
from tests.support import assert_same_rows


@pytest.fixture
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "200")
    session.conf.set("spark.smelthouse.hotKeyRows", "100")
    return session


def max_partition_size(df) -> int:
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def test_sum_by_key_is_exact_with_high_cardinality_and_hot_key(small_tasks):
    df = small_tasks.range(8000).selectExpr(
        "IF(id % 2 = 0, 0, nullif(id, 1)) AS k", "id"
    )
    sums_df = sum_by_key(df, ["k"], "id")
    assert_same_rows(sums_df, df.groupBy("k").sum("id"))
    assert max_partition_size(sums_df) < 300


def test_pair_counting_keeps_partition_size_bounded(small_tasks, monkeypatch):
    original_materialize = item_pairs.materialize
    max_sizes = []

    def materialize_spy(df):
        if "together" in df.columns:
            max_sizes.append(max_partition_size(df))
        return original_materialize(df)

    monkeypatch.setattr(item_pairs, "materialize", materialize_spy)
    baskets = item_pairs.Baskets.of(
        small_tasks.range(1000).selectExpr("id div 10", "id")
    )
    assert (
        item_pairs.find_frequent_pairs(baskets.contents(min_baskets=1)).count()
        == 100 * 45
    )
    assert max(max_sizes) < 300
