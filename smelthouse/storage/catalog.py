"""Manage the catalog entries that expose stored tables to SQL users.

All entries are external tables or views, so dropping one never deletes data files.
"""

from collections.abc import Sequence
from posixpath import basename

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from smelthouse.functions.text import to_sql_literal

# Spark's placeholder for null in partition folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Audit columns of an upsert table: the row's change batch number (0 for the base data) and a
# tombstone flag for rows that only mark their key as replaced.
CHANGE_NUMBER = "dwh_change_number"
REMOVED = "dwh_removed"

# The view comment that identifies views created by the warehouse.
_MERGE_VIEW_COMMENT = "Each key as the newest batch of changes has left it"


def partition_folder(column: str, value: object) -> str:
    """Return Spark's folder name for a date or numeric partition value."""
    return f"{column}={_NULL_PARTITION if value is None else value}"


def create_namespace(spark: SparkSession, name: str, path: str) -> None:
    """Create a namespace if it does not exist."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {to_sql_literal(path)}")


def is_registered(spark: SparkSession, name: str) -> bool:
    """Return whether ``name`` is registered in the catalog.

    Raises ``ValueError`` if it is a managed table or a view that the warehouse did not create.
    """
    if not spark.catalog.tableExists(name):
        return False
    entry = spark.catalog.getTable(name)
    if entry.tableType != "EXTERNAL" and entry.description != _MERGE_VIEW_COMMENT:
        raise ValueError(
            f"{name} is not a table of this warehouse; choose a namespace prefix"
        )
    return True


def register_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    path: str,
    partition_by: str | None,
    partition_paths: Sequence[str],
) -> None:
    """Create or replace an external table, exposing it as ``name`` only once fully defined."""
    columns_ddl = schema.toNullable().toDDL()
    partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
    table_ddl = f"({columns_ddl}) USING parquet {partition_clause} LOCATION {to_sql_literal(path)}"
    if partition_by is None and not is_registered(spark, name):
        spark.sql(f"CREATE TABLE {name} {table_ddl}")
        return
    staging_name = f"{name}__draft"
    drop_entry(spark, staging_name)
    spark.sql(f"CREATE TABLE {staging_name} {table_ddl}")
    if partition_by:
        add_partitions(spark, staging_name, partition_paths)
    drop_entry(spark, name)
    spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")


def build_latest_rows_query(base: str, changes: str, key: str) -> str:
    """Build merge-on-read SQL applying the latest batch of ``changes`` per ``key`` to ``base``."""
    projection = f"* EXCEPT ({CHANGE_NUMBER}, {REMOVED})"
    latest = f"SELECT {key} AS changed, max({CHANGE_NUMBER}) AS newest FROM {changes} GROUP BY 1"
    return f"""
        SELECT {projection} FROM {base}
        ANTI JOIN (SELECT {key} AS changed FROM {changes}) ON {key} = changed
        UNION ALL
        SELECT {projection} FROM {changes}
        SEMI JOIN ({latest}) ON {key} = changed AND {CHANGE_NUMBER} = newest
        WHERE NOT {REMOVED}
    """


def create_latest_rows_view(
    spark: SparkSession, name: str, batch_table: str, key: str
) -> None:
    """Create or replace the view ``name``, which selects the current rows of ``batch_table``."""
    base, changes = (
        f"(SELECT * FROM {batch_table} WHERE {CHANGE_NUMBER} {op} 0)" for op in "=>"
    )
    query = build_latest_rows_query(base, changes, key)
    drop_entry(spark, name)
    spark.sql(f"CREATE VIEW {name} COMMENT '{_MERGE_VIEW_COMMENT}' AS {query}")


def drop_namespace(spark: SparkSession, name: str) -> None:
    """Drop a namespace and all its entries. Use only on namespaces created by this run."""
    spark.sql(f"DROP SCHEMA IF EXISTS {name} CASCADE")


def set_table_location(spark: SparkSession, name: str, path: str) -> None:
    """Set the location of an unpartitioned table in a single statement."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION {to_sql_literal(path)}")


def add_partitions(spark: SparkSession, name: str, paths: Sequence[str]) -> None:
    """Register ``column=value`` folders as partitions in a single statement."""
    clauses = []
    for path in paths:
        column, _, value = basename(path).partition("=")
        literal = "null" if value == _NULL_PARTITION else to_sql_literal(value)
        clauses.append(
            f"PARTITION ({column} = {literal}) LOCATION {to_sql_literal(path)}"
        )
    if clauses:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(clauses)}")


def drop_entry(spark: SparkSession, name: str) -> None:
    """Drop a warehouse table or view from the catalog if it exists."""
    if is_registered(spark, name):
        entry_type = (
            "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        )
        spark.sql(f"DROP {entry_type} {name}")
