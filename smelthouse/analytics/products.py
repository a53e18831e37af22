"""Product revenue and margin reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count_distinct, desc, expr, isnotnull, try_divide

from smelthouse.operators.as_of import lookup_as_of
from smelthouse.operators.latest import latest_per_key
from smelthouse.operators.sequence import with_running_totals
from smelthouse.plans.star import Star


def performance_report(star: Star) -> DataFrame:
    """Return each current product's buyer count, sales, margin and cumulative revenue share."""
    lines = star.lines(
        "product_key", "customer_key", "quantity", "sales_amount", "product_cost"
    )
    product_metrics = (
        lines.filter(isnotnull("product_key"))
        .groupBy("product_key")
        .agg(
            count_distinct("customer_key").alias("buyers"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("sales_amount").alias("total_sales"),
            F.sum(expr("sales_amount - quantity * product_cost")).alias("margin"),
        )
    )
    report = (
        star.products.select("product_key", "product_number", "category")
        .join(product_metrics, "product_key", "left")
        .fillna(0, ["buyers", "total_quantity", "total_sales", "margin"])
    )
    sort_order = [desc("total_sales"), asc("product_key")]
    share = try_divide("running_total_sales", "overall_total_sales").alias(
        "cumulative_share"
    )
    return with_running_totals(report, sort_order, ["total_sales"]).select(
        *report.columns, share
    )


def join_product_versions(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Enrich silver order lines with the product version, cost and margin as of the order date.

    A product number can have overlapping histories under several categories; the version with the
    latest start date takes precedence. A version ends only when its successor starts, so the as-of
    join needs only start dates.
    """
    join_key = "sls_prd_key"
    start_col = "prd_start_dt"
    valid_versions = versions.filter(
        "prd_start_dt <= coalesce(prd_end_dt, prd_start_dt)"
    ).selectExpr(f"prd_key AS {join_key}", start_col, "prd_id", "cat_id", "prd_cost")
    deduped_versions = latest_per_key(
        valid_versions, [join_key, start_col], newest_by=[]
    )
    lines = sales.select(
        "sls_ord_num", join_key, "sls_order_dt", "sls_quantity", "sls_sales"
    )
    lines_with_cost = lookup_as_of(
        lines, deduped_versions, join_key, "sls_order_dt", start_col
    )
    return lines_with_cost.withColumn(
        "margin", expr("sls_sales - sls_quantity * prd_cost")
    )
