"""Customer lifetime value, retention and activity reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    first,
    hll_sketch_estimate,
    isnotnull,
    lit,
    try_divide,
)

from smelthouse.functions.dates import month_index, month_start
from smelthouse.functions.totals import sum_or_zero
from smelthouse.operators.joins import lookup
from smelthouse.operators.sequence import with_running_totals
from smelthouse.operators.sketches import (
    build_distinct_sketch,
    with_rolling_distinct_count,
)
from smelthouse.plans.star import Star
from smelthouse.storage.scratch import materialize


def build_lifetime_value_report(star: Star, run_date: date) -> DataFrame:
    """Return each customer's lifetime orders, spend, recency and spend rank. Ties share a rank."""
    customer_metrics = (
        star.lines(
            "customer_key", "order_number", "product_key", "order_date", "sales_amount"
        )
        .filter(isnotnull("customer_key"))
        .groupBy("customer_key")
        .agg(
            count_distinct("order_number").alias("order_count"),
            count_distinct("product_key").alias("product_count"),
            F.sum("sales_amount").alias("total_sales"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )
    report = materialize(
        star.customers.select("customer_key", "customer_id", "country")
        .join(customer_metrics, "customer_key", "left")
        .fillna(0, ["order_count", "product_count", "total_sales"])
        .withColumn("recency_days", datediff(lit(run_date), "last_order"))
        .withColumn("average_order", try_divide("total_sales", "order_count"))
    )
    spend_histogram = report.groupBy("total_sales").agg(count("*").alias("customers"))
    ranks = with_running_totals(
        spend_histogram, [desc("total_sales")], ["customers"]
    ).selectExpr("total_sales", "running_customers - customers + 1 AS sales_rank")
    ranked = lookup(report, ranks, "total_sales", "inner", hot_in="rows")
    return ranked.select(*report.columns, "sales_rank")


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    customer_months = (
        sales.dropna(subset=["sls_cust_id", "sls_order_dt"])
        .groupBy("sls_cust_id", month_start("sls_order_dt").alias("month"))
        .agg(F.sum("sls_sales").alias("sales"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("sls_cust_id"))
        )
    )
    months_since = month_index("month") - month_index("cohort_month")
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        customer_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            count("*").alias("active_customers"),
            sum_or_zero("sales").alias("total_sales"),
        )
        .withColumn("cohort_size", first("active_customers").over(cohort_window))
        .selectExpr(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            "active_customers / cohort_size AS retention",
            "total_sales",
        )
    )


def active_customers(
    sales: DataFrame, window_days: Sequence[int] = (30, 365)
) -> DataFrame:
    """Estimate distinct customers per order date and over rolling windows ending on that date."""
    daily = (
        sales.dropna(subset=["sls_cust_id", "sls_order_dt"])
        .groupBy(col("sls_order_dt").alias("order_date"))
        .agg(
            count("*").alias("line_count"),
            build_distinct_sketch("sls_cust_id").alias("buyers"),
        )
        .withColumn("customers_1d", hll_sketch_estimate("buyers"))
    )
    for days in window_days:
        daily = with_rolling_distinct_count(
            daily, "order_date", "buyers", days, f"customers_{days}d"
        )
    return daily.drop("buyers")
