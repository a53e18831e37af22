"""Global row numbers and running totals without a single-partition window.

The table is range-partitioned, sorted and then materialized so that partition boundaries cannot
shift when a task is retried. Each partition is then offset by the sum of the preceding partitions.
Only those sums, one row per partition, are collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from smelthouse.storage.scratch import materialize

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def with_row_numbers(
    rows: DataFrame, order_by: Sequence[str], name: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers, ordered by ``order_by`` ascending with nulls last."""
    sorted_rows = _range_partition_and_sort(
        rows, [asc_nulls_last(column) for column in order_by]
    )
    partition_sizes = dict(sorted_rows.groupBy("_block").count().collect())
    row_number = _partition_offset(partition_sizes) + col("_place") + first
    return sorted_rows.select(row_number.alias(name), "*").drop("_block", "_place")


def with_running_totals(
    rows: DataFrame, order_by: Sequence[Column], measures: Sequence[str]
) -> DataFrame:
    """Add ``running_<measure>`` and ``overall_<measure>`` for non-null integer columns.

    The running total includes the current row, so ``order_by`` should leave no ties.
    """
    sorted_rows = _range_partition_and_sort(rows, order_by)
    partition_sums = (
        sorted_rows.groupBy("_block")
        .agg(*(F.sum(m).alias(m) for m in measures))
        .collect()
    )
    partition_window = Window.partitionBy("_block").orderBy("_place")
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {}
    for measure in measures:
        sums = {row["_block"]: row[measure] for row in partition_sums}
        totals[f"running_{measure}"] = _partition_offset(sums) + F.sum(measure).over(
            running_window
        )
        totals[f"overall_{measure}"] = lit(sum(sums.values())).cast("bigint")
    return sorted_rows.withColumns(totals).drop("_block", "_place")


def _range_partition_and_sort(rows: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Range-partition, sort and materialize rows, adding their partition ID and row index.

    The input partition ID breaks ties, so even duplicate rows spread over several partitions.
    """
    sorted_rows = (
        rows.withColumn("_split", spark_partition_id())
        .repartitionByRange(*order_by, "_split")
        .sortWithinPartitions(*order_by)
        .drop("_split")
    )
    row_idx = monotonically_increasing_id() % (1 << _ROW_BITS)
    return materialize(
        sorted_rows.withColumns({"_block": spark_partition_id(), "_place": row_idx})
    )


def _partition_offset(sums: dict[int, int]) -> Column:
    offsets = accumulate(
        (sums.get(i, 0) for i in range(max(sums, default=0))), initial=0
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_block]")
