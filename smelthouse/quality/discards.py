"""Audits of the values and records silently dropped during bronze-to-silver cleaning."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, struct, when

from smelthouse.functions import rules
from smelthouse.functions.text import normalize_code
from smelthouse.operators.frames import with_labels, union_all
from smelthouse.operators.joins import lookup
from smelthouse.operators.latest import latest_per_key
from smelthouse.schemas import CATEGORIES, CUSTOMERS, DEMOGRAPHICS, PRODUCTS
from smelthouse.storage.scratch import materialize

_KNOWN_CODES = {
    (CUSTOMERS, "cst_marital_status"): rules.MARITAL_STATUSES,
    (CUSTOMERS, "cst_gndr"): rules.CRM_GENDERS,
    (PRODUCTS, "prd_line"): rules.PRODUCT_LINES,
    (DEMOGRAPHICS, "gen"): rules.ERP_GENDERS,
    (CATEGORIES, "maintenance"): rules.TRUE_VALUES + rules.FALSE_VALUES,
}


def find_unknown_codes(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Find non-blank raw codes that have no mapping and are therefore treated as blank."""

    def count_unknown_codes(table: str, column: str) -> DataFrame:
        grouped_by_code = bronze[table].groupBy(col(column).alias("code"))
        counts_df = grouped_by_code.agg(count("*").alias("row_count"))
        is_known = normalize_code("code").isin("", *_KNOWN_CODES[table, column])
        return with_labels(
            counts_df.filter(~is_known), table_name=table, column_name=column
        )

    return union_all(
        count_unknown_codes(*table_column) for table_column in _KNOWN_CODES
    )


def find_dropped_customer_records(customers_df: DataFrame) -> DataFrame:
    """Return each distinct dropped CRM record with its ``reason`` and ``dropped_rows`` count.

    The reason is ``no_id`` (null ID), ``superseded`` (a later record exists), ``tie`` (same date,
    lost the tie-break) or ``copy`` (exact duplicate of the retained record). ``dropped_rows`` sums
    to the bronze row count minus the silver row count.
    """
    columns = customers_df.columns
    with_id_df = customers_df.filter(isnotnull("cst_id"))
    latest_df = latest_per_key(
        with_id_df, ["cst_id"], ["cst_create_date"], sent=count("*")
    )
    duplicate_ids_df = latest_df.filter("sent > 1").select(
        "cst_id", struct(*columns).alias("kept")
    )
    reason = (
        when(struct(*columns).eqNullSafe(col("kept")), "copy")
        .when(expr("cst_create_date <=> kept.cst_create_date"), "tie")
        .otherwise("superseded")
    )
    duplicates_df = lookup(
        with_id_df, materialize(duplicate_ids_df), "cst_id", "inner", hot_in="rows"
    )
    without_id_df = customers_df.filter(isnull("cst_id")).withColumn(
        "reason", lit("no_id")
    )
    return (
        duplicates_df.select(*columns, reason.alias("reason"))
        .unionByName(without_id_df)
        .groupBy(*columns, "reason")
        .agg(expr("count(*) - int(reason = 'copy') AS dropped_rows"))
        .filter("dropped_rows > 0")
    )
