"""Tests that approximate aggregates are within their stated error bounds of exact pandas results."""

import pandas as pd
import pytest

from smelthouse import plain_sql, schemas
from smelthouse.analytics.jobs import (
    approx_active_customers,
    approx_order_value_quantiles,
)
from smelthouse.quality.jobs import approx_dominant_sales_keys, approx_source_profile
from tests.support import assert_same_rows, run_sql, sample_folder


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_folder) -> str:
    return odd_folder if request.param == "odd" else sample_folder("sf0.01")


@pytest.fixture
def lines(folder) -> pd.DataFrame:
    silver_sales = run_sql(
        folder, plain_sql.build_statement("silver_crm_sales_details")
    )
    return silver_sales.to_pandas(date_as_object=False)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_source_profile_is_within_error_bounds(spark, folder):
    profiles = approx_source_profile(spark, folder).collect()
    assert len({profile[:2] for profile in profiles}) == 32
    for profile in profiles:
        query = f"SELECT {profile.column_name} FROM {profile.table_name}"
        (column,) = run_sql(folder, query).columns
        values = set(column.drop_null().to_pylist())
        assert profile[2:6] == (
            len(column),
            column.null_count,
            str(min(values)),
            str(max(values)),
        )
        assert profile.distinct_estimate == approx_count(len(values))


def test_source_profile_handles_empty_tables(spark, empty_folder):
    assert_same_rows(
        approx_source_profile(spark, empty_folder),
        [
            (table, name, 0, 0, None, None, 0)
            for table, schema in schemas.SOURCES.items()
            for name in schema.names
        ],
    )


def test_dominant_sales_keys_match_exact_heavy_hitters(spark, folder):
    expected = []
    for column in ("sls_cust_id", "sls_prd_key"):
        (values,) = run_sql(
            folder, f"SELECT CAST({column} AS TEXT) FROM {schemas.SALES}"
        ).columns
        counts = values.to_pandas().value_counts()
        total = counts.sum()
        expected += [
            (column, key, n, total) for key, n in counts.items() if n * 100 >= total
        ]
    assert_same_rows(approx_dominant_sales_keys(spark, folder), expected)


def test_active_customer_counts_are_within_error_bounds(spark, folder, lines):
    lines = lines.dropna(subset=["sls_cust_id", "sls_order_dt"])
    customer_ids = lines.set_index("sls_order_dt").sls_cust_id.sort_index()
    estimates = approx_active_customers(spark, folder).collect()
    assert len(estimates) == customer_ids.index.nunique()
    for estimate in estimates:
        window_end = pd.Timestamp(estimate.order_date)
        assert estimate.line_count == len(customer_ids[window_end:window_end])
        for window_days in (1, 30, 365):
            window = customer_ids[
                window_end - pd.Timedelta(days=window_days - 1) : window_end
            ]
            assert estimate[f"customers_{window_days}d"] == approx_count(
                window.nunique()
            )


def test_order_value_quantiles_are_within_error_bounds(spark, folder, lines):
    orders = lines.groupby("sls_ord_num")
    order_values = orders.sls_sales.sum(min_count=1).dropna()
    months = (
        orders.sls_order_dt.min()
        .dt.strftime("%Y-%m-01")
        .fillna("None")[order_values.index]
    )
    estimates = approx_order_value_quantiles(spark, folder).collect()
    assert sorted(str(estimate.month) for estimate in estimates) == sorted(
        months.unique()
    )
    for estimate in estimates:
        month_values = order_values[months == str(estimate.month)]
        assert estimate.order_count == len(month_values)
        for percentile in (50, 90, 99):
            value = estimate[f"p{percentile}"]
            assert (month_values == value).any()
            assert 100 * (month_values < value).mean() <= percentile + 0.5
            assert 100 * (month_values <= value).mean() >= percentile - 0.5
