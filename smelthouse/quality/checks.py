"""Data quality checks and reports shared by the bronze and silver layers.

Each takes a :class:`Scope` and returns its results with ``layer`` as the first column.
"""

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    datediff,
    expr,
    isnull,
    lit,
    nullifzero,
    struct,
)

from smelthouse.functions import rules
from smelthouse.functions.dates import number_from_date
from smelthouse.functions.text import is_padded
from smelthouse.operators.frames import prevent_inlining, with_labels, union_all
from smelthouse.operators.joins import flag_unmatched, not_in
from smelthouse.operators.validity import with_validity_end
from smelthouse.plans.silver import VERSION_TIE_BREAKERS
from smelthouse.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATES,
)
from smelthouse.storage.scratch import materialize

# Bounds for date range validation.
EARLIEST_ORDER_DATE = 19000101
LATEST_ORDER_DATE = 20500101
EARLIEST_BIRTH_DATE = date(1924, 1, 1)

ID_COLUMNS = {CUSTOMERS: ("cst_id",), PRODUCTS: ("prd_id",)}
TEXT_COLUMNS = {
    CUSTOMERS: ("cst_firstname", "cst_lastname", "cst_gndr"),
    PRODUCTS: ("prd_nm",),
    SALES: ("sls_ord_num",),
    CATEGORIES: ("cat", "subcat"),
}
CODED_COLUMNS = {
    CUSTOMERS: ("cst_gndr", "cst_marital_status"),
    PRODUCTS: ("prd_line",),
    DEMOGRAPHICS: ("gen",),
    CATEGORIES: ("cat", "subcat"),
}


@dataclass(frozen=True)
class Scope:
    """The layers to validate, keyed by name, and the silver tables used for key lookups."""

    layers: Mapping[str, Mapping[str, DataFrame]]
    silver: Mapping[str, DataFrame]
    run_date: date

    def rows(self, table: str, **layer_filters: Column) -> DataFrame:
        """Union a table across all layers in scope, converting silver columns to bronze types.

        ``layer_filters`` optionally gives a predicate for each layer, applied before conversion.
        """

        def get_layer_rows(layer: str) -> DataFrame:
            df = self.layers[layer][table]
            if layer_filters:
                df = (
                    df.withColumn("offends", layer_filters[layer])
                    .filter("offends")
                    .drop("offends")
                )
            return with_labels(
                _to_raw_types(table, df) if layer == "silver" else df, layer=layer
            )

        return union_all(map(get_layer_rows, self.layers))

    def values(self, columns_by_table: Mapping[str, Sequence[str]]) -> DataFrame:
        """Unpivot the given columns of each table into one row per value."""
        return union_all(
            self.rows(table)
            .withColumn("table_name", lit(table))
            .unpivot(["layer", "table_name"], list(columns), "column_name", "value")
            for table, columns in columns_by_table.items()
        )


def _to_raw_types(table: str, silver_df: DataFrame) -> DataFrame:
    if table == SALES:
        return silver_df.withColumns(
            {name: number_from_date(name) for name in SALES_DATES}
        )
    if table == CATEGORIES:
        return silver_df.withColumn("maintenance", col("maintenance").cast("string"))
    return silver_df.drop("cat_id")


def has_implausible_order_date() -> Column:
    """Check whether a numeric order date is out of range, including 0 or a wrong digit count."""
    return ~col("sls_order_dt").between(EARLIEST_ORDER_DATE, LATEST_ORDER_DATE)


def is_out_of_sequence() -> Column:
    """Check whether the order date is after the ship date or due date."""
    return expr("sls_order_dt > least(sls_ship_dt, sls_due_dt)")


def has_inconsistent_amount() -> Column:
    """Check whether the amount differs from quantity times price, or any of the three is null."""
    return expr("(sls_sales = sls_quantity * sls_price) IS NOT TRUE")


def filter_to_suspect_lines(scope: Scope) -> Scope:
    """Filter the scope's order lines to those that fail validation or have unmatched keys.

    Sales is by far the largest table, so it is scanned once and the result is shared by all
    checks that report only these violations.
    """
    reference_keys = {
        "sls_prd_key": scope.silver[PRODUCTS].select("prd_key"),
        "sls_cust_id": scope.silver[CUSTOMERS].select("cst_id"),
    }
    is_invalid = (
        is_padded(col("sls_ord_num")) | is_out_of_sequence() | has_inconsistent_amount()
    )

    def find_suspect_lines(layer: str) -> DataFrame:
        lines_df = flag_unmatched(
            scope.layers[layer][SALES], reference_keys, "is_unmatched"
        )
        is_suspect = col("is_unmatched") | is_invalid | _has_bad_order_date()[layer]
        return materialize(lines_df.filter(is_suspect).drop("is_unmatched"))

    layers = {
        name: ChainMap({SALES: find_suspect_lines(name)}, scope.layers[name])
        for name in scope.layers
    }
    return replace(scope, layers=layers)


def _has_bad_order_date() -> dict[str, Column]:
    return {"bronze": has_implausible_order_date(), "silver": isnull("sls_order_dt")}


def duplicate_ids(scope: Scope) -> DataFrame:
    """Find null or duplicate customer and product IDs."""
    return (
        scope.values(ID_COLUMNS)
        .groupBy("layer", "table_name", col("value").alias("id"))
        .agg(count("*").alias("row_count"))
        .filter("id IS NULL OR row_count > 1")
    )


def untrimmed_text(scope: Scope) -> DataFrame:
    """Find text values with leading or trailing spaces."""
    return scope.values(TEXT_COLUMNS).filter(is_padded(col("value")))


def product_costs(scope: Scope) -> DataFrame:
    """Find product versions with a null or negative cost."""
    versions_df = scope.rows(PRODUCTS).select("layer", "prd_id", "prd_cost")
    return versions_df.filter("(prd_cost >= 0) IS NOT TRUE")


def product_date_ranges(scope: Scope) -> DataFrame:
    """Find product versions whose end date is before their start date."""
    versions_df = scope.rows(PRODUCTS).select(
        "layer", "prd_id", "prd_start_dt", "prd_end_dt"
    )
    return versions_df.filter(datediff("prd_end_dt", "prd_start_dt") < 0)


def sales_unknown_products(scope: Scope) -> DataFrame:
    """Find order lines whose product key matches no silver product version."""
    return not_in(
        scope.rows(SALES), "sls_prd_key", scope.silver[PRODUCTS].select("prd_key")
    )


def sales_unknown_customers(scope: Scope) -> DataFrame:
    """Find order lines whose customer ID is not in the silver customer table."""
    return not_in(
        scope.rows(SALES), "sls_cust_id", scope.silver[CUSTOMERS].select("cst_id")
    )


def sales_order_dates(scope: Scope) -> DataFrame:
    """Find order lines whose order date is out of range in bronze or null in silver."""
    return (
        scope.rows(SALES, **_has_bad_order_date())
        .select("layer", "sls_ord_num", "sls_prd_key", "sls_order_dt")
        .withColumn("sls_order_dt", nullifzero("sls_order_dt"))
    )


def sales_date_sequence(scope: Scope) -> DataFrame:
    """Find order lines whose order date is after the ship date or due date."""
    is_invalid = is_out_of_sequence()
    return scope.rows(SALES, bronze=is_invalid, silver=prevent_inlining(is_invalid))


def sales_amounts(scope: Scope) -> DataFrame:
    """Return inconsistent amount, quantity and price combinations with their proposed repairs."""
    columns = ["layer", "sls_sales", "sls_quantity", "sls_price"]
    return (
        scope.rows(SALES)
        .select(columns)
        .filter(has_inconsistent_amount())
        .distinct()
        .orderBy(*map(asc_nulls_last, columns))
        .withColumn("sls_sales_derived", rules.repaired_amount())
        .withColumn("sls_price_derived", rules.positive_price_or(rules.implied_price()))
        .withColumnsRenamed({"sls_sales": "old_sales", "sls_price": "old_price"})
    )


def demographics_orphans(scope: Scope) -> DataFrame:
    """Find ERP demographic rows whose customer number is not in the silver CRM table."""
    new_cid = rules.demographics_customer_number("cid").alias("new_cid")
    demographics_df = scope.rows(DEMOGRAPHICS).select(
        "layer", "cid", new_cid, "bdate", "gen"
    )
    return not_in(demographics_df, "new_cid", scope.silver[CUSTOMERS].select("cst_key"))


def birth_dates(scope: Scope) -> DataFrame:
    """Find birth dates after the run date or, in bronze only, before ``EARLIEST_BIRTH_DATE``."""
    is_future = col("bdate") > scope.run_date
    is_too_old = col("bdate") < EARLIEST_BIRTH_DATE
    invalid_df = scope.rows(
        DEMOGRAPHICS, bronze=is_future | is_too_old, silver=is_future
    )
    return invalid_df.select("layer", "bdate").distinct()


def location_orphans(scope: Scope) -> DataFrame:
    """Find ERP location rows whose customer number is not in the silver CRM table."""
    locations_df = scope.rows(LOCATIONS).withColumn(
        "cid", rules.location_customer_number("cid")
    )
    return not_in(locations_df, "cid", scope.silver[CUSTOMERS].select("cst_key"))


def code_domains(scope: Scope) -> DataFrame:
    """Count rows per distinct value of each categorical column."""
    values_df = scope.values(CODED_COLUMNS)
    return values_df.groupBy(values_df.columns).agg(count("*").alias("row_count"))


def country_names(scope: Scope) -> DataFrame:
    """List each country spelling with its standardized name to help spot unmapped variants."""
    return (
        scope.rows(LOCATIONS)
        .groupBy("layer", col("cntry").alias("raw_country"))
        .agg(count("*").alias("row_count"))
        .withColumn("country", rules.country_name("raw_country"))
        .select("layer", "raw_country", "country", "row_count")
        .orderBy("layer", "country")
    )


def product_derivations(scope: Scope) -> DataFrame:
    """Return each product version's original values, parsed key parts and derived end date."""
    partition_key = struct("layer", "prd_key")
    versions_df = with_validity_end(
        scope.rows(PRODUCTS).withColumn("history", partition_key),
        key="history",
        start="prd_start_dt",
        tie_breakers=[*VERSION_TIE_BREAKERS, "prd_end_dt"],
        end="derived_end_dt",
    )
    return versions_df.select(
        "layer",
        "prd_id",
        "prd_key",
        rules.category_id("prd_key").alias("cat_id"),
        rules.product_number("prd_key").alias("product_number"),
        "prd_start_dt",
        "prd_end_dt",
        "derived_end_dt",
        expr("prd_end_dt IS DISTINCT FROM derived_end_dt").alias("end_differs"),
    )


def category_list(scope: Scope) -> DataFrame:
    """Return the full category table, which is small enough to review manually."""
    return scope.rows(CATEGORIES)


@dataclass(frozen=True)
class Check:
    """A query that returns data quality violations, and the tables it validates.

    Set ``suspects_suffice`` if it never reports a line that :func:`filter_to_suspect_lines` drops.
    """

    find: Callable[[Scope], DataFrame]
    tables: tuple[str, ...]
    suspects_suffice: bool = False

    @property
    def name(self) -> str:
        """The check name used in reports."""
        return f"check_{self.find.__name__}"


CHECKS = (
    Check(duplicate_ids, tuple(ID_COLUMNS)),
    Check(untrimmed_text, tuple(TEXT_COLUMNS), suspects_suffice=True),
    Check(product_costs, (PRODUCTS,)),
    Check(product_date_ranges, (PRODUCTS,)),
    Check(sales_unknown_products, (SALES,), suspects_suffice=True),
    Check(sales_unknown_customers, (SALES,), suspects_suffice=True),
    Check(sales_order_dates, (SALES,), suspects_suffice=True),
    Check(sales_date_sequence, (SALES,), suspects_suffice=True),
    Check(sales_amounts, (SALES,), suspects_suffice=True),
    Check(demographics_orphans, (DEMOGRAPHICS,)),
    Check(birth_dates, (DEMOGRAPHICS,)),
    Check(location_orphans, (LOCATIONS,)),
)

# Reports are informational: they always return rows and are meant for manual review.
REPORTS = (code_domains, country_names, product_derivations, category_list)
