"""Append-only tables partitioned by load number."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from smelthouse.storage.table import Table


def append_load(table: Table, rows: DataFrame, column: str, number: int) -> None:
    """Idempotently append rows as partition ``number``; a retry overwrites that partition.

    A table written by a full load is first copied into partition 0, as a one-time migration.
    """
    rows = with_load_number(rows, column, number)
    if column in table.columns() or not table.exists():
        table.replace_partitions(rows, column, [number])
    elif missing_cols := set(table.columns()) - set(rows.columns):
        raise ValueError(
            f"{table.name} has columns that the load lacks: {sorted(missing_cols)}"
        )
    else:
        base_df = with_load_number(table.read(), column, 0)
        table.replace(
            rows.unionByName(base_df, allowMissingColumns=True), column, table.run_id()
        )


def compact_loads(
    table: Table, column: str, numbers: range, key: str | None = None
) -> None:
    """Compact the small files of consecutive loads into the last load's partition.

    If ``key`` is given, rows are sorted by it so that lookups can skip nearly all files and pages.
    """
    df = with_load_number(
        table.read().filter(col(column).isin(*numbers)), column, numbers[-1]
    )
    if key:
        df = df.repartitionByRange(key).sortWithinPartitions(column, key)
    table.replace_partitions(df if key else df.hint("rebalance"), column, numbers)


def with_load_number(rows: DataFrame, column: str, number: int) -> DataFrame:
    """Set ``column`` to the load number."""
    return rows.withColumn(column, lit(number).cast("bigint"))
