"""Exactly-once ingestion of landed files into bronze."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from smelthouse.concurrency import run_concurrently
from smelthouse.landing.validation import (
    ACCEPTED,
    count_lines_by_verdict,
    rejected_lines,
    validate_lines,
)
from smelthouse.operators.joins import anti_join
from smelthouse.plans.bronze import stamp_load_date
from smelthouse.schemas import SOURCES
from smelthouse.storage.appends import append_load
from smelthouse.storage.scratch import materialize
from smelthouse.storage.warehouse import Warehouse

LEDGER_TABLE = "landed_files"
QUARANTINE_TABLE = "landed_rejects"

# Audit columns: each row's load number, source file and line number.
LOAD_NUMBER = "dwh_load_number"
LINEAGE_COLUMNS = {"file_path": "dwh_file_path", "line_no": "dwh_line_no"}


def ingest_files(
    warehouse: Warehouse, lines: DataFrame, tables: Collection[str] = SOURCES
) -> None:
    """Append valid lines from new files to the bronze ``tables`` and quarantine invalid lines.

    Files already listed in the ``audit.landed_files`` ledger are skipped. The ledger determines the
    load number and is written last, so the next load overwrites an interrupted one instead of
    appending to it.
    """
    ledger = warehouse.table("audit", LEDGER_TABLE)
    load_number = 1
    if ledger.exists():
        loaded_files = ledger.read()
        load_number += loaded_files.agg(F.max(LOAD_NUMBER)).first()[0] or 0
        lines = anti_join(lines, loaded_files, "file_path")
    validated_df = materialize(validate_lines(lines))
    append = partial(append_load, column=LOAD_NUMBER, number=load_number)

    def append_to_bronze(name: str) -> None:
        df = cast_accepted_rows(
            validated_df.filter(col("source_table") == name), SOURCES[name]
        )
        append(warehouse.table("bronze", name), stamp_load_date(df))

    write_quarantine = partial(
        append, warehouse.table("audit", QUARANTINE_TABLE), rejected_lines(validated_df)
    )
    load_tasks = [partial(append_to_bronze, name) for name in tables]
    run_concurrently(warehouse.spark, [write_quarantine, *load_tasks])
    append(ledger, count_lines_by_verdict(validated_df))


def cast_accepted_rows(
    validated_df: DataFrame, schema: StructType, *extra_columns: str
) -> DataFrame:
    """Cast one source's accepted lines to ``schema``, including lineage and ``extra_columns``."""
    cast_exprs = [
        f"CAST(values[{index}] AS {field.dataType.simpleString()}) AS {field.name}"
        for index, field in enumerate(schema)
    ]
    lineage_exprs = [
        f"{name} AS {audit_name}" for name, audit_name in LINEAGE_COLUMNS.items()
    ]
    return validated_df.filter(col("verdict") == ACCEPTED).selectExpr(
        *cast_exprs, *lineage_exprs, *extra_columns
    )
