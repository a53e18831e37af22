"""Helpers for inspecting the physical plans of table writes."""

import re

from pyspark.sql import DataFrame, SparkSession

from smelthouse.operators.salting import HOT_KEY_ROWS_SETTING
from smelthouse.operators.sizing import TASK_ROWS_SETTING
from smelthouse.storage.table import Table


def create_session_with_broadcast_threshold(
    spark: SparkSession, threshold: str
) -> SparkSession:
    """Create a session with the given auto-broadcast join threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    return session


def create_packing_session(
    spark: SparkSession, task_rows: int, threshold: str = "-1"
) -> SparkSession:
    """Create a session where small inputs produce hot keys and multiple tasks and Arrow batches."""
    session = create_session_with_broadcast_threshold(spark, threshold)
    session.conf.set(TASK_ROWS_SETTING, task_rows)
    session.conf.set(HOT_KEY_ROWS_SETTING, "4")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    return session


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a tree string."""
    return df._jdf.queryExecution().executedPlan().toString()


def capture_write_plans(monkeypatch, table_name: str) -> list[str]:
    """Return a list that collects the physical plan of each subsequent write to ``table_name``."""
    original_write, plans = Table._write, []

    def write_spy(table: Table, df: DataFrame, *args, **kwargs):
        if table.name.endswith(f".{table_name}"):
            plans.append(get_physical_plan(df))
        return original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "_write", write_spy)
    return plans


def count_shuffles(plan: str, column: str) -> int:
    """Return the maximum number of shuffles downstream of any file scan that reads ``column``."""
    exchange_depths, shuffle_counts = [], []
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        exchange_depths = [d for d in exchange_depths if d < depth]
        if node.startswith("Exchange"):
            exchange_depths.append(depth)
        elif "FileScan" in node and f"{column}#" in node:
            shuffle_counts.append(len(exchange_depths))
    return max(shuffle_counts)


def count_unpacked_shuffles(plan: str, column: str) -> int:
    """Like :func:`count_shuffles`, but match any scan type and ignore shuffles of packed blocks."""
    plan = re.sub(r"Exchange \S*\(task#", "Blocks (task#", plan)
    return count_shuffles(re.sub(r"\w*Scan", "FileScan", plan), column)
