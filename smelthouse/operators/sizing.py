"""Scale shuffle partition counts with data volume to keep task sizes bounded."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, xxhash64

from smelthouse.operators.salting import salt_counts

# Session config key and default for the number of rows a task should hold in memory.
TASK_ROWS_SETTING = "spark.smelthouse.taskRows"
DEFAULT_TASK_ROWS = 1_000_000


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count needed for ``row_count`` rows, at least the default parallelism."""
    return max(
        math.ceil(row_count / get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )


def sum_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    measure: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Sum ``measure`` by key, where key cardinality may approach the row count.

    Map-side aggregation makes a task hold every distinct key that it reads. If there are more keys
    than a task should hold, only hot keys are pre-aggregated, and the rest are repartitioned first.
    ``keys_like`` is a cheaper DataFrame that contains all the keys of ``rows``.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum(measure).alias(measure))

    spark = rows.sparkSession
    keys_like = rows if keys_like is None else keys_like
    (cardinality,) = keys_like.agg(approx_count_distinct(xxhash64(*keys))).first()
    if cardinality <= get_rows_per_task(spark):
        return aggregate(rows)
    if (num_salts := salt_counts(rows, keys)) is not None:
        rows = (
            rows.filter(num_salts == 1)
            .select(*keys, measure)
            .union(aggregate(rows.filter(num_salts > 1)))
        )
    return aggregate(rows.repartition(estimate_task_count(spark, cardinality), *keys))
