"""Tests that table replacement is atomic and that SQL queries match direct reads."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from smelthouse.concurrency import run_concurrently
from smelthouse.storage.appends import append_load
from smelthouse.storage.scratch import materialize, scratch_scope
from smelthouse.storage.table import TableNotFoundError
from smelthouse.storage.warehouse import Warehouse
from tests.support import assert_same_rows, create_df

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def assert_table_rows(table, expected):
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.spark.sql(f"SELECT * FROM {table.name}"), expected)


def create_failing_df(spark):
    return spark.range(0, 8, 1, 4).filter(
        "id < 7 OR raise_error('made-up failure') IS NULL"
    )


def test_replace_supports_self_overwrite_and_schema_change(spark, warehouse):
    table = warehouse.table("silver", "numbers")
    table.replace(spark.range(2))
    assert_table_rows(table, [(0,), (1,)])
    table.replace(table.read().selectExpr("id + 5 AS id"))
    assert_table_rows(table, [(5,), (6,)])
    table.replace(table.read().selectExpr("id", "'x' AS label"))
    assert_table_rows(table, [(5, "x"), (6, "x")])


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("gold", "numbers")
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(create_failing_df(spark))
    assert not spark.catalog.tableExists(table.name)
    with pytest.raises(TableNotFoundError):
        table.read()

    table.replace(spark.range(1))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(create_failing_df(spark))
    assert_table_rows(table, [(0,)])


def test_only_specified_partitions_are_replaced_or_cleared(spark, warehouse):
    def create_monthly_df(*rows):
        return create_df(spark, rows, "n long, month date")

    table = warehouse.table("silver", "by_month")
    table.replace(create_monthly_df((1, JANUARY), (2, FEBRUARY), (3, None)), "month")
    (january_folder,) = (
        folder for folder in table.data_folders() if str(JANUARY) in folder
    )

    table.replace_partitions(create_monthly_df((4, MARCH)), "month", [MARCH])
    assert_table_rows(table, [(1, JANUARY), (2, FEBRUARY), (3, None), (4, MARCH)])
    table.replace_partitions(create_monthly_df((5, None)), "month", [FEBRUARY, None])
    assert_table_rows(table, [(1, JANUARY), (5, None), (4, MARCH)])
    assert january_folder in table.data_folders()

    table.replace(create_monthly_df(), "month")
    assert_table_rows(table, [])


def test_replace_partitions_rejects_schema_or_partitioning_mismatch(spark, warehouse):
    table = warehouse.table("bronze", "numbers")
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="other columns or partitions"):
        table.replace_partitions(spark.range(1).withColumn("load", lit(1)), "load", [1])


def test_append_load_is_idempotent_after_full_load(spark, warehouse):
    table = warehouse.table("bronze", "numbers")
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="columns that the load lacks"):
        append_load(table, spark.range(1).toDF("other"), "load", 1)
    for load_id in (1, 1, 2):
        append_load(
            table,
            create_df(spark, [(7, "x")], "id long, origin string"),
            "load",
            load_id,
        )
    assert_table_rows(table, [(0, None, 0), (7, "x", 1), (7, "x", 2)])


def test_run_deletes_only_its_own_superseded_versions(spark, tmp_path):
    Warehouse(spark, str(tmp_path), "expiry_").table("gold", "numbers").replace(
        spark.range(1)
    )
    table = Warehouse(spark, str(tmp_path), "expiry_").table("gold", "numbers")
    for row_count in range(2, 6):
        table.replace(spark.range(row_count))
    versions = sorted(
        int(path.name[-8:]) for path in (tmp_path / "gold/numbers").iterdir()
    )
    assert versions == [1, 4, 5]


def test_superseded_folders_lists_unreferenced_versions_and_partitions(spark, tmp_path):
    def open_table_in_new_run():
        return Warehouse(spark, str(tmp_path), "listed_").table("silver", "by_month")

    def create_monthly_df(*rows):
        return create_df(spark, rows, "n long, month date")

    open_table_in_new_run().replace(create_monthly_df((0, JANUARY)), "month")
    open_table_in_new_run().replace(
        create_monthly_df((1, JANUARY), (2, FEBRUARY)), "month"
    )
    open_table_in_new_run().replace_partitions(
        create_monthly_df((3, FEBRUARY)), "month", [FEBRUARY]
    )
    table = open_table_in_new_run()
    superseded = [
        folder.removeprefix(table.path) for folder in table.superseded_folders()
    ]
    assert superseded == [
        "/dwh_version=00000001",
        f"/dwh_version=00000002/month={FEBRUARY}",
    ]
    assert_table_rows(table, [(1, JANUARY), (3, FEBRUARY)])


def test_stored_tables_can_be_attached_to_another_catalog(spark, tmp_path):
    root = str(tmp_path / "it's a warehouse")
    df = spark.range(3).withColumn("part", col("id") % 2)
    source_warehouse = Warehouse(spark, root, "first_")
    source_warehouse.table("gold", "whole").replace(df)
    source_warehouse.table("gold", "parted").replace(df, "part")
    Warehouse(spark, root, "second_").attach()
    assert_same_rows(spark.table("second_gold.whole"), df)
    assert_same_rows(spark.table("second_gold.parted"), df)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_scratch_scope_deletes_only_its_own_tables_across_threads(spark):
    def create_scratch_file():
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    unscoped_file = create_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            create_scratch_file(),
            *run_concurrently(spark, [create_scratch_file]),
        ]
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)


def test_replace_does_not_overwrite_managed_table_with_same_name(spark, warehouse):
    table = warehouse.table("gold", "taken")
    spark.range(2).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="not a table of this warehouse"):
        table.replace(spark.range(5))
    assert_same_rows(spark.table(table.name), [(0,), (1,)])
