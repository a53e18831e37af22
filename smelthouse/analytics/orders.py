"""Order value, backlog and delivery performance reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr, isnotnull, percentile_approx

from smelthouse.functions.dates import month_start
from smelthouse.operators.quantiles import reaches_percentile
from smelthouse.operators.timeline import daily_balances
from smelthouse.plans.star import Star

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def delivery_performance(star: Star) -> DataFrame:
    """Return shipping time and the share of lines shipped past due, by country and month."""
    group_cols = ["country", "month"]
    duration_histogram = (
        star.lines("country", "order_date", "shipping_date", "due_date")
        .filter("shipping_date >= order_date AND due_date IS NOT NULL")
        .groupBy(
            "country",
            month_start("order_date").alias("month"),
            datediff("shipping_date", "order_date").alias("days"),
        )
        .agg(
            count("*").alias("lines"),
            expr("count_if(shipping_date > due_date) AS late"),
        )
    )
    return (
        duration_histogram.withColumn(
            "is_slow", reaches_percentile(group_cols, "days", "lines", 90)
        )
        .groupBy(group_cols)
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("late").alias("late_lines"),
            expr("sum(late) / sum(lines) AS late_share"),
            expr("sum(days * lines) / sum(lines) AS mean_days"),
            expr("min(days) FILTER (WHERE is_slow) AS p90_days"),
        )
    )


def open_backlog(sales: DataFrame) -> DataFrame:
    """Return a daily snapshot of open (placed but unshipped) and overdue silver order lines.

    To avoid exploding each line into one row per open day, this emits a positive delta on the
    order date and a negative delta on the ship date, then takes a running sum of the daily deltas.
    """
    lines = sales.selectExpr(
        "sls_order_dt AS opened",
        "sls_ship_dt AS shipped",
        "IF(sls_due_dt < sls_order_dt, sls_order_dt, sls_due_dt + 1) AS overdue_from",
        "coalesce(sls_sales, 0) AS amount",
    )
    intervals = (
        lines.groupBy("opened", "shipped", "overdue_from")
        .agg(count("*").alias("lines"), F.sum("amount").alias("amount"))
        .filter("opened < shipped")
        .withColumn("overdue", expr("IF(overdue_from < shipped, lines, 0)"))
    )
    deltas = intervals.selectExpr("""
        stack(3,
            opened, lines, amount, 0L,
            least(overdue_from, shipped), 0L, 0L, overdue,
            shipped, -lines, -amount, -overdue
        ) AS (snapshot_date, open_lines, open_sales, overdue_lines)
        """)
    return daily_balances(deltas, "snapshot_date").filter("open_lines > 0")


def order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month."""
    orders = (
        sales.filter(isnotnull("sls_ord_num"))
        .groupBy("sls_ord_num")
        .agg(
            F.sum("sls_sales").alias("value"),
            month_start(F.min("sls_order_dt")).alias("month"),
        )
        .filter(isnotnull("value"))
    )
    percentiles = percentile_approx("value", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY)
    return (
        orders.groupBy("month")
        .agg(count("*").alias("order_count"), percentiles.alias("at"))
        .selectExpr(
            "month", "order_count", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )
