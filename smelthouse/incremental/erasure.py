"""Process customer erasure (right to be forgotten) requests while preserving sales totals."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from smelthouse import schemas
from smelthouse.concurrency import run_concurrently
from smelthouse.functions import rules
from smelthouse.functions.totals import sum_or_zero
from smelthouse.incremental.batches import SOURCE_RECORD
from smelthouse.incremental.sales import is_among
from smelthouse.operators.frames import with_labels, merge_totals_by_key, union_all
from smelthouse.operators.joins import fits_broadcast, lookup, semi_join, anti_join
from smelthouse.plans import gold
from smelthouse.storage.catalog import CHANGE_NUMBER
from smelthouse.storage.scratch import materialize, materialize_result
from smelthouse.storage.table import Table
from smelthouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_TABLES = [
    *((layer, name) for layer in ("bronze", "silver") for name in schemas.SOURCES),
    *(("gold", name) for name in schemas.GOLD),
]

# Sets the boolean ``is_erased`` flag on matching rows.
RowMarker = Callable[[DataFrame], DataFrame]


def erase_customers(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Erase every ``cst_id`` in ``requests`` from all three layers and return a per-table report.

    Deletes the customers' records and dimension rows. ERP rows and records with a null id are
    deleted by customer number, unless a remaining customer shares that number. Order lines only
    have their customer references set to null. Bronze customer records map numbers to ids, so they
    are deleted last to let a rerun complete an interrupted erasure. Tables with no matching rows
    are not rewritten.

    Superseded table versions are deleted if this run wrote them. Versions from earlier runs are
    logged, and an operator must delete them to complete the erasure.
    """

    def erase_and_report() -> DataFrame:
        metrics_before = materialize(_compute_table_metrics(warehouse, "before"))
        _erase_from_layers(
            warehouse, materialize(requests.select("cst_id").dropna().distinct())
        )
        metrics = merge_totals_by_key(
            [metrics_before, _compute_table_metrics(warehouse, "after")],
            ["layer", "table_name"],
        )
        return metrics.selectExpr(
            *("layer", "table_name", "rows_before", "rows_after"),
            "linked_before - linked_after AS rows_unlinked",
            "sales_after AS total_sales",
        )

    report = materialize_result(warehouse.spark, erase_and_report)
    for table in (warehouse.table(*name) for name in _TABLES):
        if table.superseded_folders():
            # An interrupted run may have written the table without updating the catalog.
            table.register()
            table.remove_own_leftovers()
        for folder in table.superseded_folders():
            log.warning("delete %s to complete the erasure", folder)
    return report


def _erase_from_layers(warehouse: Warehouse, customer_ids: DataFrame) -> None:
    bronze_df = warehouse.read("bronze", schemas.CUSTOMERS)
    silver_df = warehouse.read("silver", schemas.CUSTOMERS)
    matched_keys = semi_join(
        bronze_df.select("cst_id", "cst_key"), customer_ids, "cst_id"
    )
    matched_keys = matched_keys.union(
        semi_join(silver_df.select("cst_id", "cst_key"), customer_ids, "cst_id")
    )
    matched_keys = materialize(matched_keys.select("cst_key").dropna().distinct())
    customer_numbers = materialize(
        anti_join(matched_keys, anti_join(silver_df, customer_ids, "cst_id"), "cst_key")
    )

    by_id = partial(_build_row_marker, customer_ids)
    by_number = partial(_build_row_marker, customer_numbers)
    customer_id_column = gold.NATURAL_KEY_AUDIT_COLUMNS["sls_cust_id"]
    erasure_specs = [
        (
            "bronze",
            schemas.DEMOGRAPHICS,
            by_number(rules.demographics_customer_number("cid")),
        ),
        ("bronze", schemas.LOCATIONS, by_number(rules.location_customer_number("cid"))),
        ("bronze", schemas.SALES, by_id(col("sls_cust_id")), "sls_cust_id"),
        ("silver", schemas.DEMOGRAPHICS, by_number(col("cid"))),
        ("silver", schemas.LOCATIONS, by_number(col("cid"))),
        ("silver", schemas.SALES, by_id(col("sls_cust_id")), "sls_cust_id"),
        ("gold", schemas.DIM_CUSTOMERS, by_id(col("customer_id"))),
        (
            "gold",
            schemas.FACT_SALES,
            by_id(col(customer_id_column)),
            "customer_key",
            customer_id_column,
        ),
    ]
    rewrite = partial(
        _rewrite_marked_partitions,
        in_place=fits_broadcast(customer_ids) and fits_broadcast(customer_numbers),
    )
    tasks = [
        partial(rewrite, warehouse.table(layer, name), *args)
        for layer, name, *args in erasure_specs
    ]
    run_concurrently(warehouse.spark, tasks)

    id_marker = by_id(col("cst_id"))
    null_id_marker = by_number(when(isnull("cst_id"), col("cst_key")))
    rewrite(warehouse.table("silver", schemas.CUSTOMERS), id_marker)
    rewrite(
        warehouse.table("bronze", schemas.CUSTOMERS),
        lambda df: null_id_marker(id_marker(df)),
    )


def _build_row_marker(erased: DataFrame, value: Column) -> RowMarker:
    """Build a marker that flags rows whose ``value`` is in ``erased``, preserving existing flags.

    ``erased`` must contain distinct values.
    """

    def mark(df: DataFrame) -> DataFrame:
        lookup_df = erased.toDF("_value").withColumn("_listed", lit(True))
        joined_df = lookup(
            df.withColumn("_value", value), lookup_df, "_value", hot_in="rows"
        )
        marked_df = joined_df.withColumn(
            "is_erased", expr("is_erased OR _listed IS NOT NULL")
        )
        return marked_df.drop("_value", "_listed")

    return mark


def _rewrite_marked_partitions(
    table: Table, mark: RowMarker, *links: str, in_place: bool
) -> None:
    """Nullify the foreign keys (``links``) of marked rows, or delete the rows if none are given.

    Only partitions containing marked rows are rewritten. Rows superseded by an upsert are included.
    ``in_place`` means marking needs no shuffle, so rows are still grouped by partition.
    """
    partition_column = table.partition_column()
    stored_df = (
        table.read()
        if partition_column != CHANGE_NUMBER
        else union_all(table.base_and_changes())
    )
    stored_df = stored_df.withColumn("is_erased", lit(False))
    partition_rows = (
        mark(stored_df)
        .filter("is_erased")
        .select(partition_column or lit(None))
        .distinct()
        .collect()
    )
    if not partition_rows:
        return
    affected_partitions = [value for (value,) in partition_rows]
    df = mark(
        stored_df.filter(is_among(partition_column, affected_partitions))
        if partition_column
        else stored_df
    )
    df = (
        _nullify_foreign_keys(df, links) if links else df.filter("NOT is_erased")
    ).drop("is_erased")
    if partition_column:
        df = df if in_place else df.hint("rebalance", partition_column)
        table.replace_partitions(df, partition_column, affected_partitions)
    else:
        table.replace(df, run_id=table.run_id())


def _nullify_foreign_keys(df: DataFrame, links: tuple[str, ...]) -> DataFrame:
    updates = {column: when(~col("is_erased"), col(column)) for column in links}
    if SOURCE_RECORD in df.columns:
        updates[SOURCE_RECORD] = col(SOURCE_RECORD).withField(
            links[0], updates[links[0]]
        )
    return df.withColumns(updates)


def _compute_table_metrics(warehouse: Warehouse, suffix: str) -> DataFrame:
    """Return per-table row counts, plus non-null customer key counts and totals for sales."""
    sales_columns = {
        schemas.SALES: ("sls_cust_id", "sls_sales"),
        schemas.FACT_SALES: ("customer_key", "sales_amount"),
    }

    def compute_metrics(layer: str, name: str) -> DataFrame:
        agg_exprs = [count("*").alias(f"rows_{suffix}")]
        if name in sales_columns:
            customer_column, amount_column = sales_columns[name]
            agg_exprs.append(count(customer_column).alias(f"linked_{suffix}"))
            agg_exprs.append(sum_or_zero(amount_column).alias(f"sales_{suffix}"))
        return with_labels(
            warehouse.read(layer, name).agg(*agg_exprs), layer=layer, table_name=name
        )

    return merge_totals_by_key(
        (compute_metrics(*table) for table in _TABLES), ["layer", "table_name"]
    )
