"""Exact percentiles of integers, computed from value counts instead of sorted groups.

Uses the nearest-rank method: a percentile is the smallest value such that at least that percentage
of the group's rows are less than or equal to it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, log1p, signum

from smelthouse.operators.joins import lookup
from smelthouse.storage.scratch import materialize

# Each log-scale bucket is about 0.4 percent wide; about 22,000 cover the 64-bit range.
_BUCKETS_PER_LOG_UNIT = 256


def reaches_percentile(
    keys: Sequence[str], value_col: str, weight_col: str, percent: int
) -> Column:
    """Return a predicate that is true for values at or above their group's percentile.

    Expects one row per group and value. A single task processes all distinct values of a group, so
    the column must have low cardinality, such as calendar days.
    """
    return _cumulative_count(keys, value_col, weight_col) >= _target_rank(
        keys, weight_col, percent
    )


def exact_percentile(
    rows: DataFrame, keys: Sequence[str], value_col: str, percent: int, output_col: str
) -> DataFrame:
    """Return one row per group with its exact percentile as ``output_col``, at any cardinality.

    Keys and values must not be null. A histogram first locates the bucket that contains the
    percentile, and only that bucket's values are sorted.
    """
    magnitude = log1p(F.abs(col(value_col).cast("double")))
    bucket = signum(value_col) * floor(magnitude * _BUCKETS_PER_LOG_UNIT)
    counts = materialize(
        rows.groupBy(*keys, value_col).count().withColumn("_band", bucket.cast("int"))
    )
    histogram = counts.groupBy(*keys, "_band").agg(F.sum("count").alias("count"))
    rows_before = _cumulative_count(keys, "_band", "count") - col("count")
    target_buckets = (
        histogram.withColumn(
            "_rank_in_band", _target_rank(keys, "count", percent) - rows_before
        )
        .filter(col("_rank_in_band").between(1, col("count")))
        .drop("count")
    )
    return (
        lookup(counts, target_buckets, [*keys, "_band"], "inner", hot_in="rows")
        .withColumn(
            "_reached",
            _cumulative_count(keys, value_col, "count") >= col("_rank_in_band"),
        )
        .filter("_reached")
        .groupBy(*keys)
        .agg(F.min(value_col).alias(output_col))
    )


def _cumulative_count(keys: Sequence[str], value_col: str, weight_col: str) -> Column:
    return F.sum(weight_col).over(Window.partitionBy(*keys).orderBy(value_col))


def _target_rank(keys: Sequence[str], weight_col: str, percent: int) -> Column:
    total = F.sum(weight_col).over(Window.partitionBy(*keys))
    return ceil(total.cast("decimal(20, 0)") * percent / 100).cast("bigint")
