"""Tests that joining a large customer dimension adds no shuffle of fact rows in any load mode."""

from random import Random

import pytest

from smelthouse import schemas
from smelthouse.operators.grouped_lookup import lookup_partitioned_by_group
from smelthouse.plans.jobs import gold_fact_sales
from smelthouse.storage.warehouse import Warehouse
from tests.shop import SHOP_TABLES
from tests.support import assert_same_rows, create_df, write_data_folder
from tests.write_plans import (
    create_session_with_broadcast_threshold,
    capture_write_plans,
    count_shuffles,
)


@pytest.fixture
def large(spark) -> Warehouse:
    """Provide a warehouse with auto-broadcast disabled, so both dimensions are treated as large."""
    return Warehouse.scratch(create_session_with_broadcast_threshold(spark, "-1"))


@pytest.fixture
def shop(tmp_path) -> str:
    return write_data_folder(tmp_path, SHOP_TABLES)


@pytest.fixture
def shuffles(monkeypatch):
    """Provide a callable counting fact-row shuffles per write (product join, then by month)."""
    plans = capture_write_plans(monkeypatch, schemas.FACT_SALES)
    return lambda: [count_shuffles(plan, "sls_ord_num") for plan in plans]


@pytest.mark.parametrize("copies", [2, 200])
def test_grouped_lookup_matches_left_join(shuffling_spark, copies):
    rng = Random(4)
    groups = [None, -1, 0, 63, 64, 24_000]
    left_rows = [
        (rng.choice([None, 1, 1, 3, n]), rng.choice(groups), n % 9) for n in range(300)
    ]
    right_rows = (
        [(n, n) for n in range(100)] + [(1, None), (None, 0)] + [(3, 7)] * copies
    )
    left_df = create_df(shuffling_spark, left_rows, "k long, g int, l long")
    right_df = create_df(shuffling_spark, right_rows, "k long, r long")
    assert_same_rows(
        lookup_partitioned_by_group(left_df, right_df, "k", "g"),
        left_df.join(right_df, "k", "left"),
    )


def test_standalone_fact_load_reuses_month_partitioning_for_customer_join(
    large, shop, shuffles
):
    fact_df = gold_fact_sales(large.spark, shop, large)
    keys_df = fact_df.select("order_number", "product_key", "customer_key")
    assert_same_rows(keys_df, [("O1", 1, 1), ("O2", 1, 2), ("O3", None, None)])
    assert shuffles() == [2]
