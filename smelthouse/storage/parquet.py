"""Shared Parquet writer that uses high compression and avoids unnecessary sorts."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

HIGH_COMPRESSION_CODEC = "zstd"

# Without concurrent writers, each task sorts all its rows by partition and spills them to disk.
_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 8

_running_writes: Counter[SparkSession] = Counter()
_lock = threading.Lock()


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "error",
    partition_by: str | None = None,
    codec: str | None = HIGH_COMPRESSION_CODEC,
) -> None:
    """Write Parquet files, then a ``_SUCCESS`` marker. ``codec=None`` uses the session default."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    with _enable_concurrent_writers(df.sparkSession) if partition_by else nullcontext():
        writer.parquet(path, mode=mode, partitionBy=partition_by, compression=codec)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers until the session's last active write finishes.

    A user-configured value is left unchanged.
    """
    with _lock:
        owns_conf = (
            spark in _running_writes
            or spark.conf.get(_CONCURRENT_WRITERS_SETTING, None) is None
        )
        if owns_conf:
            spark.conf.set(_CONCURRENT_WRITERS_SETTING, _MAX_CONCURRENT_WRITERS)
            _running_writes[spark] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _lock:
                _running_writes[spark] -= 1
                if not _running_writes[spark]:
                    del _running_writes[spark]
                    spark.conf.unset(_CONCURRENT_WRITERS_SETTING)
