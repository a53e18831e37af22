"""Upsert landed ERP demographics and locations into silver."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnull, lit, max_by, struct, when

from smelthouse.concurrency import run_concurrently
from smelthouse.landing.ingest import LINEAGE_COLUMNS, cast_accepted_rows
from smelthouse.landing.lines import source_table
from smelthouse.landing.validation import (
    ACCEPTED,
    detect_header_drift,
    rejected_lines,
    validate_lines,
)
from smelthouse.operators.joins import fetch_by_key, lookup
from smelthouse.plans.silver import (
    clean_demographics,
    clean_locations,
    with_create_date,
)
from smelthouse.schemas import DEMOGRAPHICS, LOCATIONS, SOURCES
from smelthouse.storage.scratch import materialize
from smelthouse.storage.table import Table
from smelthouse.storage.upserts import store_base, upsert
from smelthouse.storage.warehouse import Warehouse

QUARANTINE = ("audit", "erp_lines_set_aside")

# Audit column holding a row's source file and line number; null for rows from the full extract.
_SOURCE_LINE = "dwh_source_line"


def merge_erp_files(warehouse: Warehouse, lines: DataFrame, run_date: date) -> None:
    """Upsert the latest record for each customer, ordered by file path and line number.

    Rejected lines are quarantined in ``audit.erp_lines_set_aside``. Lines with no id (``no_id``) or
    from a file with a missing column (``missing_column``) are also quarantined, since they would
    overwrite valid values with nulls. Files from other sources are ignored. The merge is idempotent
    and independent of arrival order.
    """
    cleaners = {
        DEMOGRAPHICS: partial(clean_demographics, run_date=run_date),
        LOCATIONS: clean_locations,
    }
    lines = lines.filter(source_table().isin(*cleaners))
    incomplete_files = (
        detect_header_drift(lines)
        .filter("change = 'missing'")
        .select("file_path")
        .distinct()
    )
    verdict = (
        when(col("verdict") != ACCEPTED, col("verdict"))
        .when(col("is_incomplete"), "missing_column")
        .when(isnull(get("values", 0)), "no_id")
        .otherwise(ACCEPTED)
    )
    flagged_files = materialize(incomplete_files.withColumn("is_incomplete", lit(True)))
    validated_df = lookup(
        validate_lines(lines),
        flagged_files,
        "file_path",
        keys_like=lines,
        hot_in="rows",
    )
    validated_df = materialize(validated_df.withColumn("verdict", verdict))

    def merge_table(name: str) -> None:
        df = cast_accepted_rows(
            validated_df.filter(col("source_table") == name), SOURCES[name]
        )
        df = df.withColumn(_SOURCE_LINE, struct(*LINEAGE_COLUMNS.values())).drop(
            *LINEAGE_COLUMNS.values()
        )
        _upsert_rows(
            warehouse.table("silver", name), with_create_date(cleaners[name](df))
        )

    write_quarantine = partial(
        upsert, warehouse.table(*QUARANTINE), rejected_lines(validated_df), "file_path"
    )
    run_concurrently(
        warehouse.spark,
        [write_quarantine, *(partial(merge_table, name) for name in cleaners)],
    )


def _upsert_rows(table: Table, source_df: DataFrame) -> None:
    if _SOURCE_LINE not in table.columns():
        store_base(
            table,
            table.read().unionByName(source_df.limit(0), allowMissingColumns=True),
            "cid",
        )
    latest_record = max_by(struct(*source_df.columns), _SOURCE_LINE).alias("last")
    existing_by_key = fetch_by_key(table.read(), source_df, "cid").groupBy("cid")
    updates_df = materialize(
        source_df.groupBy("cid")
        .agg(latest_record)
        .join(existing_by_key.agg(F.max(_SOURCE_LINE).alias("standing")), "cid", "left")
        .filter(f"standing IS NULL OR last.{_SOURCE_LINE} > standing")
        .select("last.*")
    )
    if not updates_df.isEmpty():
        upsert(table, updates_df, "cid")
