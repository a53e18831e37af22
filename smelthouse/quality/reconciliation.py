"""Reconciliation reports on the effects of cleaning and joins, and on source system conflicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from smelthouse.functions import rules
from smelthouse.functions.dates import date_from_number, month_start
from smelthouse.operators.frames import merge_totals_by_key
from smelthouse.operators.joins import lookup
from smelthouse.operators.quantiles import exact_percentile
from smelthouse.plans.gold import Silver
from smelthouse.plans.star import Star
from smelthouse.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, SALES_DATES
from smelthouse.storage.scratch import materialize


def monthly_layer_totals(
    bronze_sales_df: DataFrame, silver_sales_df: DataFrame, star: Star
) -> DataFrame:
    """Compare line counts and sales totals per order month across bronze, silver and gold.

    Repairs explain the difference between bronze and silver, and dimension fan-out the difference
    between silver and gold. ``resolved_sales`` excludes gold lines missing a customer or product.
    """

    def aggregate_by_month(
        lines_df: DataFrame, date_col: Column | str, **metrics: Column
    ) -> DataFrame:
        agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
        return lines_df.groupBy(month_start(date_col).alias("month")).agg(*agg_exprs)

    bronze_totals_df = aggregate_by_month(
        bronze_sales_df,
        date_from_number("sls_order_dt"),
        source_rows=count("*"),
        bronze_sales=F.sum("sls_sales"),
    )
    silver_totals_df = aggregate_by_month(
        silver_sales_df, "sls_order_dt", silver_sales=F.sum("sls_sales")
    )
    gold_totals_df = aggregate_by_month(
        star.lines("order_date", "sales_amount", "has_customer", "has_product"),
        "order_date",
        gold_rows=count("*"),
        gold_sales=F.sum("sales_amount"),
        resolved_sales=expr(
            "sum(sales_amount) FILTER (WHERE has_customer AND has_product)"
        ),
    )
    return merge_totals_by_key(
        [bronze_totals_df, silver_totals_df, gold_totals_df], ["month"]
    )


def build_repair_audit_trail(raw_sales_df: DataFrame) -> DataFrame:
    """Return the old value, new value and reason for each value changed or nulled by cleaning."""

    def build_audit_entry(
        column: str, new_value: Column, is_changed: Column, reason_if_positive: str
    ) -> Column:
        old_value = col(column)
        reason = (
            when(old_value.isNull(), "missing")
            .when(old_value <= 0, "not_positive")
            .otherwise(reason_if_positive)
        )
        entry = struct(
            lit(column).alias("column_name"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
            reason.alias("reason"),
        )
        return when(is_changed, entry)

    def audit_invalid_date(column: str) -> Column:
        is_invalid = isnotnull(column) & date_from_number(column).isNull()
        return build_audit_entry(
            column, lit(None).cast("bigint"), is_invalid, "malformed"
        )

    def audit_repair(column: str, new_value: Column) -> Column:
        return build_audit_entry(
            column, new_value, ~new_value.eqNullSafe(col(column)), "inconsistent"
        )

    changes = array(
        *map(audit_invalid_date, SALES_DATES),
        audit_repair("sls_sales", rules.repaired_amount()),
        audit_repair("sls_price", rules.repaired_price()),
    )
    return (
        raw_sales_df.select(
            "sls_ord_num", "sls_prd_key", explode(changes).alias("change")
        )
        .filter(isnotnull("change"))
        .select("sls_ord_num", "sls_prd_key", "change.*")
    )


def find_price_outliers(sales_df: DataFrame, factor: int = 10) -> DataFrame:
    """Find silver lines priced at least ``factor`` times above or below their product's median.

    A price entered in cents still matches its amount, so the amount consistency check misses it.
    """
    output_columns = ["sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_price"]
    priced_df = sales_df.select(output_columns).filter(
        "sls_prd_key IS NOT NULL AND sls_price > 0"
    )
    medians_df = exact_percentile(
        priced_df, ["sls_prd_key"], "sls_price", 50, "median_price"
    )
    is_outlier = f"greatest(sls_price, median_price) div {factor:d} >= least(sls_price, median_price)"
    joined_df = lookup(
        priced_df, materialize(medians_df), "sls_prd_key", "inner", hot_in="rows"
    )
    return joined_df.filter(is_outlier).select(*output_columns, "median_price")


def count_gender_conflicts(silver: Silver) -> DataFrame:
    """Count customers per CRM and ERP gender pair, with the resolved value and a conflict flag."""
    crm_df = silver[CUSTOMERS].selectExpr("cst_key", "cst_gndr AS crm_gender")
    erp_df = (
        silver[DEMOGRAPHICS]
        .selectExpr("cid AS cst_key", "gen AS erp_gender")
        .distinct()
    )
    both_known = (col("crm_gender") != rules.UNKNOWN) & (
        col("erp_gender") != rules.UNKNOWN
    )
    is_conflict = both_known & (col("crm_gender") != col("erp_gender"))
    return (
        lookup(crm_df, erp_df, "cst_key", hot_in="rows")
        .groupBy("crm_gender", "erp_gender")
        .agg(count("*").alias("customers"))
        .withColumn("gender", rules.resolve_gender("crm_gender", "erp_gender"))
        .withColumn("conflict", is_conflict.eqNullSafe(True))
    )


def source_coverage(silver: Silver) -> DataFrame:
    """Find customer numbers that are missing or duplicated in the CRM or either ERP table."""
    source_dfs = [
        silver[CUSTOMERS].selectExpr("cst_key AS customer_number", "1 AS crm_rows"),
        silver[DEMOGRAPHICS].selectExpr(
            "cid AS customer_number", "1 AS demographic_rows"
        ),
        silver[LOCATIONS].selectExpr("cid AS customer_number", "1 AS location_rows"),
    ]
    counts_df = merge_totals_by_key(source_dfs, ["customer_number"]).filter(
        isnotnull("customer_number")
    )
    return counts_df.filter(
        "crm_rows != 1 OR demographic_rows != 1 OR location_rows != 1"
    )
