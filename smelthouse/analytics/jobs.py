"""Report jobs that read a data directory and compute silver and gold on the fly."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smelthouse.analytics import (
    baskets,
    cube,
    customers,
    identity,
    orders,
    products,
    sales,
)
from smelthouse.plans.layers import build_cleaned_layer, build_cleaned_layer_for_joins
from smelthouse.plans.star import LiveStar
from smelthouse.schemas import CUSTOMERS, DEMOGRAPHICS, PRODUCTS, SALES
from smelthouse.sources.tables import DEFAULT_RUN_DATE, read_table
from smelthouse.storage.warehouse import Warehouse


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per customer country, in descending order."""
    return sales.by_country(LiveStar.of_folder(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue per product category, in descending order."""
    return sales.sales_by_category(LiveStar.of_folder(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales totals for the whole fact table."""
    return sales.by_month(LiveStar.of_folder(spark, data_dir))


def sales_summary_cube(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the sales cube by year, country and category to ``gold.sales_summary``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    summary = cube.build_summary_cube(LiveStar.of_folder(spark, data_dir))
    return warehouse.table("gold", "sales_summary").replace(summary)


def category_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per category with prior-month, prior-year and year-to-date figures."""
    return sales.category_growth(LiveStar.of_folder(spark, data_dir))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each country."""
    return sales.top_products_by_country(LiveStar.of_folder(spark, data_dir))


def sales_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per product line by customer gender, marital status and age band."""
    return sales.by_demographics(LiveStar.of_folder(spark, data_dir))


def customer_value_report(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each customer's lifetime orders, spend, recency and spend rank."""
    return customers.build_lifetime_value_report(
        LiveStar.of_folder(spark, data_dir, run_date), run_date
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return customers.cohort_retention(build_cleaned_layer(spark, data_dir)[SALES])


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per day and over rolling 30-day and 365-day windows."""
    return customers.active_customers(build_cleaned_layer(spark, data_dir)[SALES])


def product_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current product's sales, buyer count, margin and cumulative revenue share."""
    return products.performance_report(LiveStar.of_folder(spark, data_dir))


def sales_as_of_product_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with the product version, cost and margin as of the order date."""
    silver = build_cleaned_layer(spark, data_dir)
    return products.join_product_versions(silver[SALES], silver[PRODUCTS])


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipping time and the share of late order lines, by country and month."""
    return orders.delivery_performance(LiveStar.of_folder(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily snapshot of order lines that are placed but not yet shipped."""
    return orders.open_backlog(build_cleaned_layer(spark, data_dir)[SALES])


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month."""
    return orders.order_value_quantiles(build_cleaned_layer(spark, data_dir)[SALES])


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return baskets.find_product_pairs(read_table(spark, data_dir, SALES))


def frequent_product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four products."""
    return baskets.find_frequent_itemsets(read_table(spark, data_dir, SALES))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that are linked through shared customer numbers."""
    return identity.resolve_identities(read_table(spark, data_dir, CUSTOMERS))


def customer_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers by exact birth date and fuzzy name match."""
    silver = build_cleaned_layer_for_joins(spark, data_dir)
    return identity.find_duplicate_candidates(silver[CUSTOMERS], silver[DEMOGRAPHICS])
