"""Job entry points that run the models on a data directory.

By default, predictions are made as of mid-2024 so they can be evaluated against actuals from the
following six months.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smelthouse.models.categories import impute_categories
from smelthouse.models.demand import forecast_demand
from smelthouse.models.late_shipment import predict_late_shipment
from smelthouse.models.recommendations import recommend_products
from smelthouse.models.repeat_purchase import predict_repeat_purchase
from smelthouse.models.segments import segment_customers
from smelthouse.plans.layers import build_cleaned_layer
from smelthouse.plans.star import LiveStar
from smelthouse.schemas import SALES
from smelthouse.sources.tables import DEFAULT_RUN_DATE

DEFAULT_HISTORY_START = date(2021, 1, 1)
DEFAULT_CUTOFF = date(2024, 7, 1)


def product_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on product names and predict a category for every current product."""
    return impute_categories(LiveStar.of_folder(spark, data_dir).products)


def customer_segments(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Cluster customers into five segments by recency, order count and spend."""
    return segment_customers(build_cleaned_layer(spark, data_dir)[SALES], run_date)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict which customers will buy again in the six months from ``cutoff``."""
    return predict_repeat_purchase(build_cleaned_layer(spark, data_dir)[SALES], cutoff)


def late_shipment_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict which order lines in the six months from ``cutoff`` ship after their due date."""
    return predict_late_shipment(LiveStar.of_folder(spark, data_dir), cutoff)


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    history_start: date = DEFAULT_HISTORY_START,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast each category's units for the six months from ``cutoff``."""
    return forecast_demand(LiveStar.of_folder(spark, data_dir), history_start, cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend five products per customer, excluding those they bought before ``cutoff``."""
    return recommend_products(build_cleaned_layer(spark, data_dir)[SALES], cutoff)
