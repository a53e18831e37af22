"""Late shipment prediction: which order lines will ship after their due date."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, datediff, lit, month

from smelthouse.models.features import with_probability
from smelthouse.plans.star import Period, Star

# Features known at order time: destination, product category, seasonality and allowed lead time.
_FEATURE_COLUMNS = ["country", "category", "order_month", "allowance"]

# Lead time is scaled as days / (|days| + this value). The result is monotonic in days but bounded
# between -1 and 1, so a mistyped year doesn't create an outlier.
_TYPICAL_DAYS_ALLOWED = 14


def predict_late_shipment(star: Star, cutoff: date, months: int = 6) -> DataFrame:
    """Predict the late-shipment probability of each line ordered in the ``months`` from ``cutoff``.

    A logistic regression is trained on lines ordered and shipped before the cutoff. Lines with the
    same features and label are pre-aggregated into weighted examples, so the training set size
    doesn't depend on the number of lines. ``is_late`` is the actual outcome.
    """
    output_cols = [
        "order_number",
        "product_key",
        "customer_key",
        "order_date",
        "due_date",
    ]
    lead_time_days = datediff("due_date", "order_date")
    derived_cols = {
        "is_late": col("shipping_date") > col("due_date"),
        "order_month": month("order_date").cast("string"),
        "allowance": lead_time_days / (F.abs(lead_time_days) + _TYPICAL_DAYS_ALLOWED),
    }

    def load_order_lines(period: Period, *columns: str) -> DataFrame:
        order_lines = star.lines(
            *columns, "shipping_date", "country", "category", ordered=period
        )
        return order_lines.dropna(subset=["shipping_date", "due_date"]).withColumns(
            derived_cols
        )

    cutoff_col = lit(cutoff)
    test_df = load_order_lines(
        (cutoff_col, add_months(cutoff_col, months)), *output_cols
    )
    train_df = (
        load_order_lines((None, cutoff_col), "order_date", "due_date")
        .filter(col("shipping_date") < cutoff)
        .groupBy(*_FEATURE_COLUMNS, col("is_late").cast("int").alias("label"))
        .agg(count("*").alias("weight"))
    )
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=1 << 14
    )
    classifier = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=20)
    scored = with_probability(
        hasher.transform(test_df), hasher.transform(train_df), classifier
    )
    return scored.select(*output_cols, "is_late", "probability")
