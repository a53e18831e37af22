"""Shared test helpers."""

import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from smelthouse.schemas import DELIVERIES, SOURCES
from smelthouse.storage.table import Table

TABLES = SOURCES | DELIVERIES


def sample_folder(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame, where ``schema`` is a DDL string or a source or delivery table name."""
    resolved_schema = TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(rows, resolved_schema), resolved_schema
    )


def write_data_folder(
    data_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]
) -> str:
    """Write one Parquet file per input table; tables missing from ``rows_by_table`` are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        table = _to_arrow_table(rows_by_table.get(name, ()), schema)
        pq.write_table(
            table, data_dir / f"{name}.parquet", row_group_size=max(len(table) // 4, 1)
        )
    return str(data_dir)


def _to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_landing_lines(**csv_by_table: str) -> list[tuple]:
    """Build landing-line rows from the contents of one CSV file per source table."""
    return [
        (f"{table}/2025-03-01/part.csv", line_number, line)
        for table, text in csv_by_table.items()
        for line_number, line in enumerate(text.split("\n"), 1)
    ]


def inject_write_failure(
    monkeypatch, table_name: str, after_writing: bool = False
) -> None:
    """Make writes to a table fail, simulating a crash just before or after the write."""
    original_write = Table._write

    def failing_write(table: Table, *args, **kwargs):
        if not table.name.endswith(f".{table_name}"):
            return original_write(table, *args, **kwargs)
        if after_writing:
            original_write(table, *args, **kwargs)
        raise OSError("made-up outage")

    monkeypatch.setattr(Table, "_write", failing_write)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query with in-process DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset, rounding floats to 12 significant digits."""

    def normalize(value: object) -> object:
        if isinstance(value, float):
            return float(f"{value:.12g}")
        return tuple(value) if isinstance(value, list) else value

    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(normalize, row)) for row in collected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Iterable], expected: DataFrame | Iterable[Iterable]
) -> None:
    """Assert that both inputs have the same rows and duplicate counts, ignoring order."""
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    missing = list((expected_rows - actual_rows).elements())
    extra = list((actual_rows - expected_rows).elements())
    assert not missing and not extra, (
        f"{len(missing)} rows missing, such as {missing[:3]}; "
        f"{len(extra)} rows too many, such as {extra[:3]}"
    )


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the reference SQL result."""
    expected = run_sql(data_dir, sql)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual_df.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(actual_df, (row.values() for row in expected.to_pylist()))
