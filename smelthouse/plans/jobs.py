"""Silver and gold load jobs that use the source tables in a data directory as bronze.

Each job writes its tables to ``warehouse``, or to a new scratch warehouse if none is given, and
reads them back to produce its result.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smelthouse import schemas
from smelthouse.operators.frames import count_rows_by_label, drop_audit_columns
from smelthouse.plans import gold
from smelthouse.plans.inventory import column_inventory
from smelthouse.plans.layers import (
    build_cleaned_layer_for_joins,
    read_raw_layer,
    read_stored_layer,
)
from smelthouse.plans.silver import load_silver
from smelthouse.sources.tables import DEFAULT_RUN_DATE, read_table
from smelthouse.storage.warehouse import Warehouse


def silver_crm_cust_info(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load each customer's latest CRM record, with names trimmed and codes mapped to labels."""
    return _load_silver_table(spark, data_dir, warehouse, schemas.CUSTOMERS)


def silver_crm_prd_info(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load product versions, with composite keys split and end dates from the next version."""
    return _load_silver_table(spark, data_dir, warehouse, schemas.PRODUCTS)


def silver_crm_sales_details(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict_dates: bool = False,
) -> DataFrame:
    """Load order lines with parsed dates and repaired amounts and prices."""
    return _load_silver_table(
        spark, data_dir, warehouse, schemas.SALES, strict_dates=strict_dates
    )


def silver_erp_cust_az12(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Load ERP demographics keyed by CRM customer number, with future birth dates set to null."""
    return _load_silver_table(
        spark, data_dir, warehouse, schemas.DEMOGRAPHICS, run_date
    )


def silver_erp_loc_a101(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load ERP locations keyed by CRM customer number, with country codes mapped to names."""
    return _load_silver_table(spark, data_dir, warehouse, schemas.LOCATIONS)


def silver_erp_px_cat_g1v2(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load ERP categories, with the maintenance flag parsed as a boolean."""
    return _load_silver_table(spark, data_dir, warehouse, schemas.CATEGORIES)


def silver_layer_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Reload all six silver tables and profile their columns.

    Returns each column's type, input and output row counts, and null count.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    bronze = read_raw_layer(spark, data_dir)
    load_silver(warehouse, bronze, run_date)
    inventory_df = column_inventory(read_stored_layer(warehouse, "silver"))
    return inventory_df.join(
        count_rows_by_label(["table_name"], rows_in=bronze), "table_name"
    ).selectExpr(
        "table_name",
        "column_name",
        "data_type",
        "rows_in",
        "row_count AS rows_out",
        "null_count",
    )


def gold_dim_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Load the customer dimension from CRM and ERP data, with a dense surrogate key."""
    warehouse = warehouse or Warehouse.scratch(spark)
    silver = build_cleaned_layer_for_joins(spark, data_dir, run_date)
    gold.load_dimensions(warehouse, silver, [gold.CUSTOMER_DIMENSION])
    return warehouse.read("gold", schemas.DIM_CUSTOMERS)


def gold_dim_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the dimension of current products and their categories, with a dense surrogate key."""
    warehouse = warehouse or Warehouse.scratch(spark)
    gold.load_dimensions(
        warehouse,
        build_cleaned_layer_for_joins(spark, data_dir),
        [gold.PRODUCT_DIMENSION],
    )
    return warehouse.read("gold", schemas.DIM_PRODUCTS)


def gold_fact_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Load both dimensions and the sales fact that references them, and return the fact table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    gold.load_gold(warehouse, build_cleaned_layer_for_joins(spark, data_dir, run_date))
    return drop_audit_columns(warehouse.read("gold", schemas.FACT_SALES))


def gold_layer_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Rebuild the star schema and return each column's type, row count and null count."""
    warehouse = warehouse or Warehouse.scratch(spark)
    gold.load_gold(warehouse, build_cleaned_layer_for_joins(spark, data_dir, run_date))
    return column_inventory(
        {name: warehouse.read("gold", name) for name in schemas.GOLD}
    )


def _load_silver_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    name: str,
    run_date: date = DEFAULT_RUN_DATE,
    strict_dates: bool = False,
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(spark)
    load_silver(
        warehouse, {name: read_table(spark, data_dir, name)}, run_date, strict_dates
    )
    return read_stored_layer(warehouse, "silver")[name]
