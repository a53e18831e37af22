"""Sales reports by country, category, month and customer demographics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    expr,
    row_number,
    try_divide,
    year,
)

from smelthouse.functions.dates import month_index
from smelthouse.functions.totals import sum_or_zero
from smelthouse.plans.star import Star


def by_country(star: Star) -> DataFrame:
    """Return total sales per customer country, descending. Excludes lines without a customer."""
    return (
        star.sums("sales_amount", "country", "has_customer")
        .filter("has_customer")
        .selectExpr("country", "sales_amount AS total_sales")
        .orderBy(desc_nulls_last("total_sales"))
    )


def sales_by_category(star: Star) -> DataFrame:
    """Return total revenue per product category, descending. Excludes lines without a product."""
    return (
        star.sums("sales_amount", "category", "has_product")
        .filter("has_product")
        .selectExpr("category", "sales_amount AS total_revenue")
        .orderBy(desc_nulls_last("total_revenue"))
    )


def by_month(star: Star) -> DataFrame:
    """Return total sales per order month. Undated lines fall under a null month, sorted last."""
    return (
        star.sums("sales_amount", "order_month")
        .selectExpr("order_month AS month", "sales_amount AS total_sales")
        .orderBy(asc_nulls_last("month"))
    )


def category_growth(star: Star) -> DataFrame:
    """Return monthly sales per category with prior-month, prior-year and year-to-date figures."""
    monthly_sales = (
        star.sums("sales_amount", "category", "order_month", "has_product")
        .filter("has_product AND order_month IS NOT NULL")
        .selectExpr(
            "category",
            "order_month AS month",
            "coalesce(sales_amount, 0) AS total_sales",
        )
        .withColumn("index", month_index("month"))
    )

    def lag_sales(months: int) -> Column:
        lag_window = (
            Window.partitionBy("category")
            .orderBy("index")
            .rangeBetween(-months, -months)
        )
        return F.sum("total_sales").over(lag_window)

    ytd_window = Window.partitionBy("category", year("month")).orderBy("index")
    report = monthly_sales.select(
        "category",
        "month",
        "total_sales",
        F.sum("total_sales").over(ytd_window).alias("year_to_date"),
        lag_sales(1).alias("previous_month"),
        lag_sales(12).alias("previous_year"),
    )
    yoy_growth = try_divide(col("total_sales") - col("previous_year"), "previous_year")
    return report.withColumn("yearly_growth", yoy_growth)


def top_products_by_country(star: Star, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by sales in each country, breaking ties by product key."""
    rank_window = Window.partitionBy("country").orderBy(
        desc("total_sales"), "product_key"
    )
    # Spark applies the window group limit within each task before shuffling by country.
    top_products = (
        star.lines("country", "product_key", "sales_amount", "has_customer")
        .filter("has_customer AND product_key IS NOT NULL")
        .groupBy("country", "product_key")
        .agg(sum_or_zero("sales_amount").alias("total_sales"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
    )
    return top_products.join(star.products, "product_key").select(
        "country",
        "position",
        "product_key",
        "product_number",
        "product_name",
        "total_sales",
    )


def by_demographics(star: Star) -> DataFrame:
    """Return sales per product line by customer gender, marital status and age at order date."""
    lines = star.lines(
        "customer_key",
        "gender",
        "marital_status",
        "birth_date",
        "product_line",
        "order_date",
        "sales_amount",
        "has_product",
    )
    is_before_birthday = expr(
        "month(order_date) * 100 + day(order_date) < month(birth_date) * 100 + day(birth_date)"
    )
    age = year("order_date") - year("birth_date") - is_before_birthday.cast("int")
    return (
        lines.filter("has_product AND customer_key IS NOT NULL")
        .withColumn("age", age)
        .withColumn("age_band", expr("IF(age >= 0, age - age % 10, NULL)"))
        .groupBy("gender", "marital_status", "age_band", "product_line")
        .agg(
            count_distinct("customer_key").alias("buyers"),
            count("*").alias("line_count"),
            sum_or_zero("sales_amount").alias("total_sales"),
        )
    )
