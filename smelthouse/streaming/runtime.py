"""Shared streaming utilities: file sources, checkpointing and idempotent writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from smelthouse.schemas import DELIVERIES
from smelthouse.storage.appends import append_load, compact_loads
from smelthouse.storage.scratch import scratch_scope
from smelthouse.storage.table import Table
from smelthouse.storage.warehouse import Warehouse

# Audit column holding the ID of the micro-batch that wrote the row.
BATCH = "dwh_batch"

# Number of appended batches to compact into one, to limit file and partition counts.
COMPACT_EVERY = 100

# State grows with the data, so store it on disk and checkpoint only the changelog.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def watch_deliveries(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` using the schema of ``table``."""
    reader = spark.readStream.schema(DELIVERIES[table])
    return reader.option("recursiveFileLookup", True).parquet(folder)


def start_job(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint in the warehouse.

    After a failure, Spark replays the last batch through ``write_batch`` with the same batch ID.
    """

    def write_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            write_batch(batch_df, batch_id)

    writer = rows.writeStream.outputMode(output_mode).foreachBatch(write_with_cleanup)
    return writer.start(checkpointLocation=warehouse.checkpoint_path(name))


def append_batch(
    table: Table, rows: DataFrame, number: int, key: str | None = None
) -> None:
    """Append a batch, overwriting it on replay. Optionally sort by ``key`` for later lookups."""
    append_load(table, rows.sortWithinPartitions(key) if key else rows, BATCH, number)
    compact_when_due(table, BATCH, number, key)


def compact_when_due(
    table: Table, column: str, number: int, key: str | None = None
) -> None:
    """Every ``COMPACT_EVERY`` batches, compact the partitions preceding batch ``number``."""
    if number > 0 and number % COMPACT_EVERY == 0:
        compact_loads(table, column, range(number - COMPACT_EVERY, number), key)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Default to RocksDB state for streams started in this context, keeping explicit settings."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
