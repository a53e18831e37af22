"""Data quality jobs that use the source tables in a data directory as the bronze layer.

The suites load tables missing from the warehouse and never modify existing ones.
Foreign key checks follow SQL ``NOT IN`` semantics: they return no rows if a reference key is null.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smelthouse.plans import gold
from smelthouse.plans.layers import (
    build_cleaned_layer,
    build_cleaned_layer_for_joins,
    get_missing_tables,
    read_raw_layer,
    read_stored_layer,
)
from smelthouse.plans.silver import load_silver
from smelthouse.plans.star import LiveStar
from smelthouse.quality import (
    checks,
    discards,
    linkage,
    profiling,
    reconciliation,
    star_checks,
)
from smelthouse.quality.checks import Scope
from smelthouse.quality.fingerprints import compute_fingerprints
from smelthouse.quality.suites import run_gold_suite, run_layer_suite
from smelthouse.schemas import CUSTOMERS, PRODUCTS, SALES
from smelthouse.sources.tables import DEFAULT_RUN_DATE, read_table
from smelthouse.storage.warehouse import Warehouse


def bronze_quality_suite(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Run all checks on the raw tables, store the results and count the issues per check."""
    warehouse = warehouse or Warehouse.scratch(spark)
    bronze = read_raw_layer(spark, data_dir)
    missing_tables = get_missing_tables(
        warehouse, "silver", bronze, CUSTOMERS, PRODUCTS
    )
    load_silver(warehouse, missing_tables, run_date)
    scope = Scope({"bronze": bronze}, read_stored_layer(warehouse, "silver"), run_date)
    return run_layer_suite(warehouse, scope)


def silver_quality_suite(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Run all checks on the stored silver tables and count the issues remaining after cleaning."""
    warehouse = warehouse or Warehouse.scratch(spark)
    missing_tables = get_missing_tables(
        warehouse, "silver", read_raw_layer(spark, data_dir)
    )
    load_silver(warehouse, missing_tables, run_date)
    silver = read_stored_layer(warehouse, "silver")
    return run_layer_suite(warehouse, Scope({"silver": silver}, silver, run_date))


def gold_quality_suite(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check surrogate key uniqueness and referential integrity in the stored gold tables."""
    warehouse = warehouse or Warehouse.scratch(spark)
    gold.load_missing_tables(warehouse, build_cleaned_layer_for_joins(spark, data_dir))
    return run_gold_suite(warehouse)


def check_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate customer and product IDs in bronze and silver."""
    return checks.duplicate_ids(_build_bronze_silver_scope(spark, data_dir))


def check_untrimmed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find text values with leading or trailing spaces in bronze and silver."""
    return checks.untrimmed_text(_build_bronze_silver_scope(spark, data_dir))


def check_code_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of each categorical column, before and after standardization."""
    return checks.code_domains(_build_bronze_silver_scope(spark, data_dir))


def check_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw country spelling with its standardized name."""
    return checks.country_names(_build_bronze_scope(spark, data_dir)).drop("layer")


def check_product_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product versions with a null or negative cost in bronze and silver."""
    return checks.product_costs(_build_bronze_silver_scope(spark, data_dir))


def check_product_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product versions whose raw or derived end date is before their start date."""
    return checks.product_date_ranges(_build_bronze_silver_scope(spark, data_dir))


def check_product_derivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the parsed key parts and derived end date of each raw product version."""
    return checks.product_derivations(_build_bronze_scope(spark, data_dir)).drop(
        "layer"
    )


def check_birth_dates(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find birth dates that are implausibly old or after ``run_date``."""
    return checks.birth_dates(_build_bronze_silver_scope(spark, data_dir, run_date))


def check_demographics_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze and silver ERP demographic rows with no matching silver CRM customer."""
    return checks.demographics_orphans(_build_bronze_silver_scope(spark, data_dir))


def check_location_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze and silver ERP location rows with no matching silver CRM customer."""
    return checks.location_orphans(_build_bronze_silver_scope(spark, data_dir))


def check_sales_unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze and silver order lines with no matching silver product version."""
    return checks.sales_unknown_products(_build_bronze_silver_scope(spark, data_dir))


def check_sales_unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze and silver order lines with no matching silver customer."""
    return checks.sales_unknown_customers(_build_bronze_silver_scope(spark, data_dir))


def check_sales_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose order date is out of range in bronze or null in silver."""
    return checks.sales_order_dates(_build_bronze_silver_scope(spark, data_dir))


def check_sales_date_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze and silver order lines whose order date is after the ship date or due date."""
    return checks.sales_date_sequence(_build_bronze_silver_scope(spark, data_dir))


def check_sales_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent amount, quantity and price combinations in bronze and silver."""
    return checks.sales_amounts(_build_bronze_silver_scope(spark, data_dir))


def check_fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows with no match in one or both dimensions."""
    return star_checks.fact_orphans(LiveStar.of_folder(spark, data_dir))


def check_fact_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (order number, product key) pairs in the fact table."""
    return star_checks.fact_grain(LiveStar.of_folder(spark, data_dir))


def check_dimension_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate dimension business keys that cause join fan-out in the fact table."""
    return star_checks.dimension_fanout(build_cleaned_layer_for_joins(spark, data_dir))


def check_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose price differs from the product median by a factor of ten or more."""
    return reconciliation.find_price_outliers(
        build_cleaned_layer(spark, data_dir)[SALES]
    )


def check_unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched values of all five foreign keys and suggest likely matches."""
    return linkage.find_unmatched_keys(build_cleaned_layer_for_joins(spark, data_dir))


def check_category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ERP category rows and CRM product versions per category ID."""
    return linkage.category_coverage(build_cleaned_layer(spark, data_dir))


def check_order_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines have conflicting customer IDs or order dates."""
    return linkage.find_inconsistent_orders(build_cleaned_layer(spark, data_dir)[SALES])


def check_unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmapped raw codes and count the rows whose value is discarded as a result."""
    return discards.find_unknown_codes(read_raw_layer(spark, data_dir))


def customer_dedup_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write CRM records dropped by deduplication, with reasons, to ``audit.dropped_customers``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    dropped_df = discards.find_dropped_customer_records(
        read_table(spark, data_dir, CUSTOMERS)
    )
    return warehouse.table("audit", "dropped_customers").replace(dropped_df)


def table_fingerprints(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute the expected row counts and checksums of all fifteen tables after a full load."""
    silver = build_cleaned_layer_for_joins(spark, data_dir, run_date)
    gold = LiveStar(silver).tables()
    return compute_fingerprints(
        bronze=read_raw_layer(spark, data_dir), silver=silver, gold=gold
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly line counts and sales totals across bronze, silver and gold."""
    silver = build_cleaned_layer_for_joins(spark, data_dir)
    raw_sales_df = read_table(spark, data_dir, SALES)
    return reconciliation.monthly_layer_totals(
        raw_sales_df, silver[SALES], LiveStar(silver)
    )


def sales_repair_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write an audit trail of all sales values changed by cleaning to ``audit.sales_repairs``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    audit_df = reconciliation.build_repair_audit_trail(
        read_table(spark, data_dir, SALES)
    )
    return warehouse.table("audit", "sales_repairs").replace(audit_df)


def gender_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gender conflicts between CRM and ERP, and show the value used in the dimension."""
    return reconciliation.count_gender_conflicts(
        build_cleaned_layer_for_joins(spark, data_dir)
    )


def customer_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer numbers that are missing or duplicated in the CRM or either ERP table."""
    return reconciliation.source_coverage(build_cleaned_layer(spark, data_dir))


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, range and approximate cardinality of each source column."""
    return profiling.profile_columns(read_raw_layer(spark, data_dir))


def approx_dominant_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products with at least 1% of order lines, such as catch-all accounts."""
    return profiling.find_hot_sales_keys(read_table(spark, data_dir, SALES))


def _build_bronze_silver_scope(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> Scope:
    silver = build_cleaned_layer(spark, data_dir, run_date)
    return Scope(
        {"bronze": read_raw_layer(spark, data_dir), "silver": silver}, silver, run_date
    )


def _build_bronze_scope(spark: SparkSession, data_dir: str) -> Scope:
    bronze = read_raw_layer(spark, data_dir)
    silver = build_cleaned_layer(spark, data_dir)
    return Scope({"bronze": bronze}, silver, DEFAULT_RUN_DATE)
