"""Tests that loads spanning many tasks shuffle order lines as compressed columnar chunks."""

from datetime import date

import pytest

from smelthouse import schemas
from smelthouse.plans import gold
from smelthouse.plans.jobs import gold_fact_sales
from smelthouse.plans.layers import build_cleaned_layer
from tests.shop import SHOP_TABLES
from tests.support import assert_same_rows, write_data_folder
from tests.write_plans import (
    create_packing_session,
    get_physical_plan,
    capture_write_plans,
    count_unpacked_shuffles,
)

KEYS = ["order_number", "product_key", "customer_key"]
KEYED_LINES = [("O1", 1, 1), ("O2", 1, 2), ("O3", None, None)]


@pytest.fixture
def copies(spark) -> int:
    return spark.sparkContext.defaultParallelism


@pytest.fixture
def busy_shop(tmp_path, copies) -> str:
    new_customer = (2, "K2", "Eva", "Berg", "S", "F", date(2025, 1, 1), None)
    overrides = {
        schemas.SALES: SHOP_TABLES[schemas.SALES] * copies,
        schemas.CUSTOMER_DELIVERIES: [new_customer],
    }
    return write_data_folder(tmp_path, SHOP_TABLES | overrides)


def test_large_fact_with_small_dimensions_uses_packed_shuffle(spark, busy_shop, copies):
    silver = build_cleaned_layer(
        create_packing_session(spark, task_rows=2, threshold="10m"), busy_shop
    )
    dimensions = [dimension.build(silver) for dimension in gold.DIMENSIONS]
    fact_df = gold.build_fact_partitioned_by_month(silver[schemas.SALES], *dimensions)
    assert count_unpacked_shuffles(get_physical_plan(fact_df), "sls_ord_num") == 0
    assert_same_rows(fact_df.select(KEYS), KEYED_LINES * copies)


def test_customer_erp_joins_use_packed_shuffle(spark, busy_shop, monkeypatch):
    original_with_row_numbers = gold.with_row_numbers
    plans = []

    def capture_plan(df, *args):
        plans.append(get_physical_plan(df))
        return original_with_row_numbers(df, *args)

    monkeypatch.setattr(gold, "with_row_numbers", capture_plan)
    packed_df, plain_df = (
        gold.CUSTOMER_DIMENSION.build(build_cleaned_layer(session, busy_shop))
        for session in (create_packing_session(spark, task_rows=2), spark)
    )
    assert [
        count_unpacked_shuffles(plans[0], column) for column in ("bdate", "cntry")
    ] == [0, 0]
    assert_same_rows(packed_df, plain_df)


def test_large_product_dimension_join_uses_packed_shuffle(
    spark, busy_shop, copies, monkeypatch
):
    plans = capture_write_plans(monkeypatch, schemas.FACT_SALES)
    fact_df = gold_fact_sales(create_packing_session(spark, task_rows=2), busy_shop)
    assert [count_unpacked_shuffles(plan, "sls_ord_num") for plan in plans] == [0]
    assert_same_rows(fact_df.select(KEYS), KEYED_LINES * copies)
