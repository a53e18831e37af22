"""Tests for Parquet compression and writer configuration."""

import pyarrow.parquet as pq

from smelthouse.storage.warehouse import Warehouse

CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_tables_use_zstd_compression(spark, warehouse):
    df = warehouse.table("silver", "t").replace(
        spark.range(9).selectExpr("id", "id % 3 p"), "p"
    )
    file_metadata = [
        pq.read_metadata(uri.removeprefix("file:")) for uri in df.inputFiles()
    ]
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}


def test_partitioned_write_preserves_session_config(spark):
    session = spark.newSession()
    table = Warehouse.scratch(session).table("silver", "t")
    df = session.range(0, 60, 1, 1).selectExpr("id", "id % 20 AS p")
    assert sorted(table.replace(df, "p").collect()) == df.collect()
    assert session.conf.get(CONCURRENT_WRITERS_SETTING, None) is None
    session.conf.set(CONCURRENT_WRITERS_SETTING, "3")
    table.replace(df, "p")
    assert session.conf.get(CONCURRENT_WRITERS_SETTING) == "3"
