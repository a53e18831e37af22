"""Silver layer: deduplicate, standardise and repair each source table, without joining them."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from smelthouse import schemas
from smelthouse.functions import rules
from smelthouse.functions.dates import date_from_number, utc_now
from smelthouse.functions.text import trim_spaces
from smelthouse.operators.frames import conform_to_schema
from smelthouse.operators.latest import latest_per_key
from smelthouse.operators.validity import with_validity_end
from smelthouse.plans.loading import TableLoad, replace_tables
from smelthouse.storage.warehouse import Warehouse

# Raw columns that break ties between versions of a product with the same start date.
VERSION_TIE_BREAKERS = ("prd_id", "prd_nm", "prd_cost", "prd_line")


def clean_customers(records: DataFrame) -> DataFrame:
    """Return each customer's latest CRM record, standardised. Null ids are dropped."""
    valid_df = records.filter(col("cst_id").isNotNull())
    return standardise_customers(
        latest_per_key(valid_df, ["cst_id"], ["cst_create_date"])
    )


def standardise_customers(records: DataFrame) -> DataFrame:
    """Trim customer names and map marital status and gender codes to labels."""
    return records.withColumns(
        {
            "cst_firstname": trim_spaces("cst_firstname"),
            "cst_lastname": trim_spaces("cst_lastname"),
            "cst_marital_status": rules.map_code_to_label(
                "cst_marital_status", rules.MARITAL_STATUSES
            ),
            "cst_gndr": rules.map_code_to_label("cst_gndr", rules.CRM_GENDERS),
        }
    )


def clean_products(versions: DataFrame) -> DataFrame:
    """Split product keys, standardise cost and line, and derive end dates from the next version.

    The CRM's own end dates mostly precede their start dates, so they are ignored. Version history
    is tracked by the full raw key, including the category.
    """
    end_dated_df = with_validity_end(
        versions, "prd_key", "prd_start_dt", VERSION_TIE_BREAKERS, end="prd_end_dt"
    )
    return end_dated_df.withColumns(
        {
            "cat_id": rules.category_id("prd_key"),
            "prd_key": rules.product_number("prd_key"),
            "prd_cost": coalesce("prd_cost", lit(0)),
            "prd_line": rules.map_code_to_label("prd_line", rules.PRODUCT_LINES),
        }
    )


def clean_sales(lines: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Parse the numeric dates of order lines, and repair amounts and prices.

    Both repairs use only the raw values. With ``strict_dates``, an eight-digit value that is not a
    valid date fails the query instead of becoming null.
    """
    dates = {name: date_from_number(name, strict_dates) for name in schemas.SALES_DATES}
    repairs = {
        "sls_sales": rules.repaired_amount(),
        "sls_price": rules.repaired_price(),
    }
    return lines.withColumns(dates | repairs)


def clean_demographics(rows: DataFrame, run_date: date) -> DataFrame:
    """Strip id prefixes, null out birth dates after ``run_date`` and map gender codes to labels."""
    return rows.withColumns(
        {
            "cid": rules.demographics_customer_number("cid"),
            "bdate": when(col("bdate") <= run_date, col("bdate")),
            "gen": rules.map_code_to_label("gen", rules.ERP_GENDERS),
        }
    )


def clean_locations(rows: DataFrame) -> DataFrame:
    """Remove dashes from ids and map country codes to names."""
    return rows.withColumns(
        {
            "cid": rules.location_customer_number("cid"),
            "cntry": rules.country_name("cntry"),
        }
    )


def clean_categories(rows: DataFrame) -> DataFrame:
    """Parse the maintenance flag as a boolean."""
    return rows.withColumn("maintenance", rules.parse_boolean("maintenance"))


def to_silver(
    name: str, raw_df: DataFrame, run_date: date, strict_dates: bool = False
) -> DataFrame:
    """Clean the source table ``name`` and conform it to its silver schema."""
    clean_fn = {
        schemas.CUSTOMERS: clean_customers,
        schemas.PRODUCTS: clean_products,
        schemas.SALES: partial(clean_sales, strict_dates=strict_dates),
        schemas.DEMOGRAPHICS: partial(clean_demographics, run_date=run_date),
        schemas.LOCATIONS: clean_locations,
        schemas.CATEGORIES: clean_categories,
    }[name]
    return conform_to_schema(
        clean_fn(raw_df.selectExpr(*schemas.SOURCES[name].names)), schemas.SILVER[name]
    )


def with_create_date(rows: DataFrame) -> DataFrame:
    """Add an audit column with the silver load timestamp."""
    return rows.withColumn(schemas.CREATE_DATE, utc_now())


def load_silver(
    warehouse: Warehouse,
    bronze: Mapping[str, DataFrame],
    run_date: date,
    strict_dates: bool = False,
    run_id: str | None = None,
) -> list[TableLoad]:
    """Clean each given bronze table and overwrite the corresponding silver table."""

    def build(name: str) -> DataFrame:
        return with_create_date(to_silver(name, bronze[name], run_date, strict_dates))

    builders = {name: partial(build, name) for name in bronze}
    return replace_tables(warehouse, "silver", builders, run_id)
