"""Shared fixtures for Spark sessions, warehouses and data folders."""

import pytest
from pyspark.sql import SparkSession

from smelthouse.operators.salting import HOT_KEY_ROWS_SETTING
from smelthouse.session import build_session
from smelthouse.storage.warehouse import Warehouse
from tests.odd_rows import generate_edge_case_tables
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Test queries are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.driver.memory": "4g",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark) -> SparkSession:
    """Return a session that forces input splits, shuffles and salting even on small datasets."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.openCostInBytes", "1024")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    session.conf.set(HOT_KEY_ROWS_SETTING, "4")
    return session


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})
