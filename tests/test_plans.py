"""Tests for scans and shuffles in physical plans, which affect cost at scale but not correctness."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import lit

from smelthouse import schemas
from smelthouse.analytics import cube, sales
from smelthouse.operators.joins import lookup, not_in, anti_join
from smelthouse.plans import gold
from smelthouse.plans.layers import build_cleaned_layer, read_raw_layer
from smelthouse.plans.star import LiveStar, StoredStar
from smelthouse.quality import checks
from smelthouse.storage.warehouse import Warehouse
from tests.shop import SHOP_TABLES
from tests.support import assert_same_rows, create_df, sample_folder, write_data_folder


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def large_spark(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def folder() -> str:
    return sample_folder("sf0.001")


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "table", [schemas.SALES, schemas.DEMOGRAPHICS, schemas.LOCATIONS]
)
def test_cleaning_uses_no_shuffles_or_python_udfs(spark, folder, plan_of, table):
    assert set(
        parse_plan_operators(plan_of(build_cleaned_layer(spark, folder)[table]))
    ) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
    }


def test_customer_deduplication_uses_partial_aggregation(spark, folder, plan_of):
    plan = plan_of(build_cleaned_layer(spark, folder)[schemas.CUSTOMERS])
    assert parse_plan_operators(plan).count("Exchange") == 1
    assert plan.index("partial_min") < plan.index("hashpartitioning(cst_id")


def test_quality_check_uses_column_pruning_and_predicate_pushdown(
    spark, folder, plan_of
):
    bronze = read_raw_layer(spark, folder)
    plan = plan_of(
        checks.sales_order_dates(checks.Scope({"bronze": bronze}, {}, date.max))
    )
    assert (
        "ReadSchema: struct<sls_ord_num:string,sls_prd_key:string,sls_order_dt:bigint>"
        in plan
    )
    assert "LessThan(sls_order_dt,19000101)" in plan


def test_fact_build_broadcasts_small_dimensions(spark, folder, plan_of):
    silver = build_cleaned_layer(spark, folder)
    dimensions = [dimension.build(silver) for dimension in gold.DIMENSIONS]
    operators = parse_plan_operators(
        plan_of(gold.build_fact(silver[schemas.SALES], *dimensions))
    )
    assert operators.count("BroadcastHashJoin") == 2 and "Exchange" not in operators


def test_joins_respect_broadcast_threshold(large_spark, folder, plan_of):
    bronze = read_raw_layer(large_spark, folder)
    sales_df = bronze[schemas.SALES]
    customers_df = bronze[schemas.CUSTOMERS]
    keys_df = customers_df.selectExpr("cst_id AS sls_cust_id").dropna()
    for df in (
        lookup(sales_df, keys_df, "sls_cust_id"),
        not_in(sales_df, "sls_cust_id", keys_df),
    ):
        assert "Broadcast" not in plan_of(df)


def test_small_batch_join_does_not_shuffle_large_table(spark, plan_of):
    large_df = spark.range(5_000_000).selectExpr("id", "-id AS value")
    batch_df = create_df(spark, [(7,), (7,), (-1,), (None,)], "id long")
    expected_lookup = [(7, -7), (7, -7), (-1, None), (None, None)]
    for result_df, expected in [
        (lookup(batch_df, large_df, "id"), expected_lookup),
        (anti_join(batch_df, large_df, "id"), [(-1,), (None,)]),
    ]:
        operators = parse_plan_operators(plan_of(result_df))
        assert "BroadcastHashJoin" in operators and "Range" not in operators
        assert_same_rows(result_df, expected)


def test_filters_do_not_reparse_cleaned_dates(spark, folder, plan_of):
    lines_df = LiveStar.of_folder(spark, folder).lines("order_date", "due_date")
    filtered_df = lines_df.filter(
        "order_date < due_date AND year(order_date) BETWEEN 2022 AND 2023"
    )
    assert plan_of(filtered_df).count("make_date") == 2


def test_join_without_hot_keys_is_not_salted(large_spark, plan_of):
    df = large_spark.range(1000)
    assert "Generate" not in parse_plan_operators(
        plan_of(lookup(df, df.selectExpr("id", "1"), "id"))
    )


def test_sales_are_preaggregated_before_large_dimension_join(
    large_spark, folder, plan_of
):
    plan = plan_of(sales.by_country(LiveStar.of_folder(large_spark, folder)))
    assert plan.index("partial_sum") < plan.index("hashpartitioning(sls_cust_id")


def test_cube_is_not_expanded_before_shuffle(spark, folder, plan_of):
    operators = parse_plan_operators(
        plan_of(cube.build_summary_cube(LiveStar.of_folder(spark, folder)))
    )
    assert "Expand" not in operators
    after_last_generate = operators[
        len(operators) - operators[::-1].index("Generate") :
    ]
    assert (
        after_last_generate.count("Exchange") == 1
        and "Window" not in after_last_generate
    )


def test_date_range_filter_is_pushed_down_through_salted_joins(
    shuffling_spark, tmp_path, plan_of
):
    lines = [
        ("O", "P1", 5, 20240015 + 100 * month, 0, 0, 1, 1, 1) for month in range(6, 10)
    ] * 10
    folder = write_data_folder(tmp_path, SHOP_TABLES | {schemas.SALES: lines})
    warehouse = Warehouse.scratch(shuffling_spark)
    gold.load_gold(warehouse, build_cleaned_layer(shuffling_spark, folder))
    date_range = lit(date(2024, 7, 15)), lit(date(2024, 9, 15))
    stars = LiveStar.of_folder(shuffling_spark, folder), StoredStar.of_warehouse(
        warehouse
    )
    live_df, stored_df = (
        star.lines("order_date", "country", ordered=date_range) for star in stars
    )
    assert "_salt" in plan_of(live_df) and "_salt" in plan_of(stored_df)
    assert plan_of(live_df).index(">= 2024-07-15") < plan_of(live_df).index(
        "hashpartitioning"
    )
    assert re.search(
        r"PartitionFilters: .*dwh_month_folder#\d+ >= 2024-07-01", plan_of(stored_df)
    )
    assert "GreaterThanOrEqual(order_date,2024-07-15)" in plan_of(stored_df)
    for df in (live_df, stored_df):
        assert_same_rows(
            df, [(date(2024, month, 15), "Germany") for month in (7, 8)] * 10
        )
