"""Repeat purchase prediction: which customers will buy again."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
    when,
)

from smelthouse.models.features import as_vector, log_scaled, with_probability
from smelthouse.storage.scratch import materialize


def predict_repeat_purchase(
    sales: DataFrame, cutoff: date, months: int = 6
) -> DataFrame:
    """Predict each existing buyer's probability of ordering in the ``months`` from ``cutoff``.

    The model trains on the two periods of that length before the cutoff, so a single season doesn't
    bias the base rate. Each example pairs a customer's features as of the period start with whether
    they bought during it. The returned ``bought_again`` is the actual outcome, never trained on.
    """
    order_days = (
        sales.selectExpr("sls_cust_id AS customer_id", "sls_order_dt AS day")
        .dropna()
        .distinct()
    )
    period_start = add_months(lit(cutoff), -months * col("periods_back"))
    order_age_days = when(col("day") < period_start, datediff(period_start, "day"))
    in_period = (col("day") >= period_start) & (
        col("day") < add_months(period_start, months)
    )
    snapshots = materialize(
        order_days.withColumn("periods_back", explode(lit([0, 1, 2])))
        .withColumns({"age": order_age_days, "in_period": in_period})
        .groupBy("customer_id", "periods_back")
        .agg(
            expr("max(day) FILTER (WHERE age IS NOT NULL) AS last_order"),
            F.min("age").alias("recency"),
            F.max("age").alias("tenure"),
            count("age").alias("order_days"),
            expr("count_if(age <= 365) AS days_in_year"),
            expr("count_if(age <= 182) AS days_in_half_year"),
            bool_or("in_period").alias("bought_again"),
        )
        .filter("order_days > 0")
    )
    feature_cols = (
        "recency",
        "tenure",
        "order_days",
        "days_in_year",
        "days_in_half_year",
    )
    # Monotonic in recency but always below 1, so a mistyped year doesn't create an outlier.
    scaled_recency = expr("recency / (recency + 365)")
    features_df = snapshots.withColumn(
        "features", as_vector([scaled_recency, *map(log_scaled, feature_cols)])
    )
    train_df = features_df.filter("periods_back > 0").selectExpr(
        "features", "int(bought_again) AS label", "1 AS weight"
    )
    classifier = LogisticRegression(regParam=1e-3, maxIter=20)
    scored = with_probability(
        features_df.filter("periods_back = 0"), train_df, classifier
    )
    return scored.select("customer_id", "last_order", "bought_again", "probability")
