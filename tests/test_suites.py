"""Tests that quality suites store the same results as standalone checks despite pre-filtering."""

import pytest

from smelthouse import schemas
from smelthouse.plans.layers import build_cleaned_layer, read_raw_layer
from smelthouse.quality import jobs
from smelthouse.quality.checks import Scope, filter_to_suspect_lines
from smelthouse.sources.tables import DEFAULT_RUN_DATE
from tests.shop import SHOP_TABLES
from tests.support import assert_same_rows, write_data_folder

# The order number of each synthetic line names its only data quality issue.
LINES = [
    ("none", "P1", 5, 20240105, 20240107, 20240110, 20, 2, 10),
    ("padded ", "P1", 5, 20240105, 20240107, 20240110, 20, 2, 10),
    ("product", "P7", 5, 20240105, 20240107, 20240110, 20, 2, 10),
    ("customer", "P1", 7, 20240105, 20240107, 20240110, 20, 2, 10),
    ("no customer", "P1", None, 20240105, 20240107, 20240110, 20, 2, 10),
    ("date", "P1", 5, 0, 20240107, 20240110, 20, 2, 10),
    ("sequence", "P1", 5, 20240108, 20240107, None, 20, 2, 10),
    ("amount", "P1", 5, 20240105, 20240107, 20240110, 20, None, 10),
]


def build_bronze_silver_scope(spark, base_dir, **table_overrides):
    data_dir = write_data_folder(
        base_dir, SHOP_TABLES | {schemas.SALES: LINES} | table_overrides
    )
    silver = build_cleaned_layer(spark, data_dir)
    return Scope(
        {"bronze": read_raw_layer(spark, data_dir), "silver": silver},
        silver,
        DEFAULT_RUN_DATE,
    )


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_suspect_filter_keeps_lines_with_any_quality_issue(request, tmp_path, session):
    filtered_scope = filter_to_suspect_lines(
        build_bronze_silver_scope(request.getfixturevalue(session), tmp_path)
    )
    expected = [
        (layer, line[0]) for layer in ("bronze", "silver") for line in LINES[1:]
    ]
    assert_same_rows(
        filtered_scope.rows(schemas.SALES).select("layer", "sls_ord_num"), expected
    )


def test_gold_suite_detects_duplicate_keys_in_stored_dimension(
    spark, warehouse, tmp_path
):
    data_dir = write_data_folder(tmp_path, SHOP_TABLES)
    jobs.gold_quality_suite(spark, data_dir, warehouse)
    products_table = warehouse.table("gold", schemas.DIM_PRODUCTS)
    products_table.replace(products_table.read().union(products_table.read()))
    issues_df = jobs.gold_quality_suite(spark, data_dir, warehouse).select(
        "check_name", "issue_count"
    )
    expected = [
        ("customer_key_unique", 0),
        ("product_key_unique", 1),
        ("fact_resolves", 1),
    ]
    assert_same_rows(issues_df, expected)
