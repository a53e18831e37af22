"""Referential integrity diagnostics and suggested fixes for unmatched join keys."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, regexp_replace, when

from smelthouse.concurrency import run_concurrently
from smelthouse.functions.rules import DEMOGRAPHICS_PREFIX
from smelthouse.functions.text import normalize_code
from smelthouse.operators.frames import with_labels, merge_totals_by_key, union_all
from smelthouse.operators.joins import lookup
from smelthouse.plans.gold import Silver
from smelthouse.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from smelthouse.storage.scratch import materialize

# Maps each silver foreign key used in gold joins to the (table, column) it references.
FOREIGN_KEYS = {
    (SALES, "sls_prd_key"): (PRODUCTS, "prd_key"),
    (SALES, "sls_cust_id"): (CUSTOMERS, "cst_id"),
    (DEMOGRAPHICS, "cid"): (CUSTOMERS, "cst_key"),
    (LOCATIONS, "cid"): (CUSTOMERS, "cst_key"),
    (PRODUCTS, "cat_id"): (CATEGORIES, "id"),
}


def find_unmatched_keys(silver: Silver) -> DataFrame:
    """Return each unmatched non-null foreign key with its row count and a suggested match.

    Unlike the ``NOT IN`` checks, this still reports unmatched keys when a reference key is null.
    ``suggested_key`` is the reference key that differs only in case, punctuation, whitespace or
    ERP prefixes; it is null unless there is exactly one such key.
    """

    def count_keys(table: str, column: str) -> DataFrame:
        alphanumeric_key = regexp_replace(
            normalize_code("key_value"), r"[^\p{L}\p{N}]", ""
        )
        normalized_key = regexp_replace(
            alphanumeric_key, f"^(?:{DEMOGRAPHICS_PREFIX})++", ""
        )
        return (
            silver[table]
            .groupBy(col(column).cast("string").alias("key_value"))
            .agg(count("*").alias("row_count"))
            .dropna()
            .withColumn("core", normalized_key)
        )

    def check_foreign_key(table: str, column: str) -> DataFrame:
        source_df = count_keys(table, column)
        reference_df = count_keys(*FOREIGN_KEYS[table, column])
        unique_match = when(count("*") == 1, F.min("key_value"))
        suggestions_df = reference_df.groupBy("core").agg(
            unique_match.alias("suggested_key")
        )
        unmatched_df = materialize(
            source_df.join(reference_df, "key_value", "left_anti")
        )
        result_df = lookup(unmatched_df, suggestions_df, "core", hot_in="rows").drop(
            "core"
        )
        return with_labels(result_df, table_name=table, column_name=column)

    tasks = [partial(check_foreign_key, *foreign_key) for foreign_key in FOREIGN_KEYS]
    return union_all(run_concurrently(silver[SALES].sparkSession, tasks))


def category_coverage(silver: Silver) -> DataFrame:
    """Count ERP category rows and CRM product versions for each category ID in either system.

    A missing ERP row leaves products uncategorized, and duplicate ERP rows inflate their sales
    through join fan-out. A category with no product versions is unused.
    """
    categories_df = silver[CATEGORIES].selectExpr(
        "id AS category_id", "1 AS listed_rows"
    )
    products_df = silver[PRODUCTS].selectExpr(
        "cat_id AS category_id",
        "1 AS product_versions",
        "int(prd_end_dt IS NULL) AS current_products",
    )
    return merge_totals_by_key([categories_df, products_df], ["category_id"]).filter(
        isnotnull("category_id")
    )


def find_inconsistent_orders(sales_df: DataFrame) -> DataFrame:
    """Find orders whose silver lines have conflicting customer IDs or order dates, ignoring nulls.

    Reports that count orders per customer or month count these more than once.
    """
    return (
        sales_df.filter(isnotnull("sls_ord_num"))
        .groupBy("sls_ord_num")
        .agg(
            count("*").alias("line_count"),
            F.min("sls_cust_id").alias("smallest_customer_id"),
            F.max("sls_cust_id").alias("largest_customer_id"),
            F.min("sls_order_dt").alias("first_order_date"),
            F.max("sls_order_dt").alias("last_order_date"),
        )
        .filter(
            "smallest_customer_id < largest_customer_id OR first_order_date < last_order_date"
        )
    )
