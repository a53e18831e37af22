"""Detect hot keys and salt them in proportion to their frequency."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    grouping,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Session config key and default for the minimum row count of a hot key.
HOT_KEY_ROWS_SETTING = "spark.smelthouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Expected number of sampled rows for a key exactly at the hot key threshold.
_HOT_KEY_SAMPLE_ROWS = 50

# Salts are hashed to partitions, so it takes this many per partition to fill them evenly.
_SALTS_PER_PARTITION = 16


def salt_counts(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of salts each key needs, or None if no key is hot.

    A key is hot if it would fill half a shuffle partition alone, so there are at most two per
    partition; all keys containing a null count as one. Each hot key gets salts in proportion to its
    share of the rows, so the total number of salts depends on the partition count and not on the
    data volume. Other keys get one salt.

    Key frequencies are estimated from a sample, which affects partitioning but never the result.
    """
    conf = rows.sparkSession.conf
    min_rows = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    min_hits = min(min_rows, _HOT_KEY_SAMPLE_ROWS)
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))

    keys_not_null = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in keys))
    typed_keys = (
        col(field.name).cast(field.dataType) for field in rows.select(*keys).schema
    )
    key_hash = when(keys_not_null, xxhash64(*typed_keys)).otherwise(0)
    sample = rows.select(key_hash.alias("key")).sample(min_hits / min_rows, seed=0)
    top_counts = (
        sample.rollup("key")
        .agg(count("*").alias("hits"), grouping("key").alias("is_total"))
        .filter(col("hits") >= min_hits)
        .orderBy(desc("is_total"), desc("hits"))
        .take(1 + 2 * num_partitions)
    )
    hot_keys = defaultdict(list)
    for row in top_counts[1:]:
        if (partition_load := row.hits / top_counts[0].hits * num_partitions) >= 0.5:
            hot_keys[
                2 ** math.ceil(math.log2(partition_load * _SALTS_PER_PARTITION))
            ].append(row.key)
    if not hot_keys:
        return None
    return coalesce(
        *(
            when(key_hash.isin(hashes), num_salts)
            for num_salts, hashes in hot_keys.items()
        ),
        lit(1),
    )


def assign_salt(rows: DataFrame, num_salts: Column) -> Column:
    """Assign each row one of ``num_salts`` salts by hashing its columns and input partition ID.

    This also spreads out duplicate rows and, unlike a random salt, is deterministic across task
    retries.
    """
    return pmod(F.hash(*rows.columns, spark_partition_id()), num_salts)


def explode_salts(num_salts: Column) -> Column:
    """Replicate a row once for each salt from 0 to ``num_salts - 1``."""
    return explode(sequence(lit(0), num_salts - 1))
