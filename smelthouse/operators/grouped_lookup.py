"""Join rows to a large lookup table and partition them by month in a single shuffle.

A regular join would shuffle the rows by join key, and the write would shuffle them again. Here they
go straight to their output partitions, and each lookup row is sent to the partitions that need it.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    explode,
    expr,
    floor,
    inline_outer,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from smelthouse.operators.joins import lookup
from smelthouse.operators.packed_join import packed_join, should_use_packed_join
from smelthouse.operators.salting import explode_salts, assign_salt, salt_counts
from smelthouse.operators.sizing import estimate_task_count

# Groups map to this many buckets, so one bigint bitmask can record which buckets need a key.
_NUM_BUCKETS = 64


def lookup_partitioned_by_group(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    group_col: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run a left :func:`lookup` that clusters each group into as few partitions as can hold it.

    ``group_col`` is an integer column, such as a month number. ``keys_like`` is a cheaper DataFrame
    that contains every (join key, group) pair in ``rows``.
    """
    keys_like = rows if keys_like is None else keys_like
    table = table.dropna(subset=[on])
    if salt_counts(table, [on]) is not None:
        return lookup(rows, table, on, keys_like=keys_like).hint("rebalance", group_col)

    bucket = coalesce(pmod(group_col, lit(_NUM_BUCKETS)), lit(0)).cast("int")
    key_buckets = keys_like.select(on, bucket.alias("_slot"))
    num_salts = salt_counts(keys_like, [on])
    num_salts = lit(1) if num_salts is None else num_salts
    row_counts = dict(key_buckets.groupBy("_slot").count().collect())
    bucket_sizes = [row_counts.get(bucket_id, 1) for bucket_id in range(_NUM_BUCKETS)]
    tasks = estimate_task_count(rows.sparkSession, sum(bucket_sizes))
    partition_id = _assign_buckets_to_partitions(
        bucket_sizes, tasks, xxhash64(on, "_salt")
    )
    salted = rows.withColumns({"_slot": bucket, "_salt": assign_salt(rows, num_salts)})
    keys = [on, "_slot", "_salt"]
    value_cols = table.drop(on).columns

    if should_use_packed_join(rows.sparkSession, sum(row_counts.values())):
        lookup_tasks = estimate_task_count(
            rows.sparkSession, sum(bucket_sizes) + table.count()
        )
        replicas = packed_join(
            key_buckets, table, [on], "inner", lookup_tasks, distinct_rows=True
        )
        replicas = replicas.withColumn("_salt", explode_salts(num_salts))
        return packed_join(salted, replicas, keys, "left", tasks, partition_id).select(
            *rows.columns, *value_cols
        )

    replicas = (
        table.select(on, struct(*value_cols).alias("_match"))
        .join(
            key_buckets.groupBy(on).agg(expr("bit_or(shiftleft(1L, _slot)) AS _slots")),
            on,
        )
        .withColumn("_slot", explode(lit(list(range(_NUM_BUCKETS)))))
        .filter("bit_get(_slots, _slot) = 1")
        .select(on, "_match", "_slot", explode_salts(num_salts).alias("_salt"))
    )
    matches = collect_list("_match").over(Window.partitionBy(*keys, "_task"))
    return (
        salted.unionByName(replicas, allowMissingColumns=True)
        .withColumn("_task", partition_id)
        .repartitionById(tasks, "_task")
        .withColumn("_matches", matches)
        .filter(isnull("_match"))
        .select(*rows.columns, inline_outer("_matches"))
    )


def _assign_buckets_to_partitions(
    bucket_sizes: list[int], tasks: int, key_hash: Column
) -> Column:
    """Return each row's partition ID by splitting the concatenated buckets into equal ranges."""
    offset, size = (
        expr(f"array({', '.join(f'{value}L' for value in values)})[_slot]")
        for values in (accumulate(bucket_sizes, initial=0), bucket_sizes)
    )
    position = offset + pmod(key_hash, size)
    return floor(position / math.ceil(sum(bucket_sizes) / tasks)).cast("int")
