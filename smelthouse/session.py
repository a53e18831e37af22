"""SparkSession setup for the CLI."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results, so jobs can run on any other session too.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when dimension partitions are small, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A load runs many short queries, which would thrash a small codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    conf = (
        DEFAULT_SPARK_CONF | _get_local_mode_conf(master) | dict(conf_overrides or {})
    )
    builder = SparkSession.builder.appName("smelthouse").config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()


def _get_local_mode_conf(master: str | None) -> dict[str, str]:
    """Return config overrides for local mode, or an empty dict for any other master.

    Spark's defaults target clusters. A single machine needs a task per core, even for small files.
    """
    master_type, _, threads = (master or "").removesuffix("]").partition("[")
    if master_type != "local":
        return {}
    return {
        "spark.sql.shuffle.partitions": (
            threads if threads.isdigit() else str(os.cpu_count())
        ),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
