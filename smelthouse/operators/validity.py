"""Validity ranges for versioned records that only have a start date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    date_sub,
    desc_nulls_first,
    lead,
    row_number,
    spark_partition_id,
    when,
)


def with_validity_end(
    versions_df: DataFrame, key: str, start: str, tie_breakers: Sequence[str], end: str
) -> DataFrame:
    """Set ``end`` to the day before the next version of the same key starts.

    Versions are ordered by ``start`` and then ``tie_breakers``, ascending with nulls last. The
    last version gets a null end date. Null keys are treated as a single key.

    To avoid sending a key's entire history to one task, versions with a same-day successor in the
    same input partition are resolved separately. Only one version per day and input partition is
    compared with the key's remaining versions.
    """
    order_cols = [start, *tie_breakers]
    same_day_window = Window.partitionBy(key, start, "_split").orderBy(
        *map(desc_nulls_first, order_cols)
    )
    history_window = Window.partitionBy(key, "_settled_in").orderBy(
        *map(asc_nulls_last, order_cols)
    )
    has_same_day_successor = row_number().over(same_day_window) > 1
    is_resolved = col("_settled_in").isNotNull()
    next_start = when(is_resolved, col(start)).otherwise(
        lead(start).over(history_window)
    )
    return (
        versions_df.withColumn("_split", spark_partition_id())
        .withColumn(
            "_settled_in", when(has_same_day_successor, F.hash(start, "_split"))
        )
        .withColumn(end, date_sub(next_start, 1))
        .drop("_split", "_settled_in")
    )
