"""Customer segmentation by recency, order count and spend (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    isnotnull,
    lit,
    stddev_pop,
    struct,
)

from smelthouse.functions.totals import sum_or_zero
from smelthouse.models.features import as_vector, log_scaled
from smelthouse.storage.scratch import materialize

_RFM_COLUMNS = ("recency_days", "order_count", "total_sales")

# A standard deviation below this is floating-point noise from a constant column.
_MIN_STDDEV = 1e-12


def segment_customers(
    sales: DataFrame, run_date: date, num_segments: int = 5
) -> DataFrame:
    """Cluster customers in silver sales with k-means on standardised, log-scaled RFM features.

    Segments are numbered from 0 in ascending order of centroid spend.
    """
    customers = materialize(
        sales.filter(isnotnull("sls_cust_id") & (col("sls_order_dt") <= run_date))
        .groupBy(col("sls_cust_id").alias("customer_id"))
        .agg(
            datediff(lit(run_date), F.max("sls_order_dt")).alias("recency_days"),
            count_distinct("sls_ord_num").alias("order_count"),
            sum_or_zero("sls_sales").alias("total_sales"),
        )
    )
    log_features = [log_scaled(measure) for measure in _RFM_COLUMNS]
    num_customers, *moments = customers.agg(
        count("*"),
        *(struct(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    if num_customers == 0:
        return customers.withColumn("segment", lit(0))
    standardised = [
        (feature - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, moments)
    ]
    features_df = customers.withColumn("features", as_vector(standardised))

    model = KMeans(k=num_segments, seed=0, maxIter=50, tol=0.01).fit(features_df)
    spend = [
        centroid[_RFM_COLUMNS.index("total_sales")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(range(len(spend)), key=spend.__getitem__)
    segment = array_position(lit(clusters_by_spend), col("prediction")).cast("int") - 1
    return model.transform(features_df).select(
        *customers.columns, segment.alias("segment")
    )
