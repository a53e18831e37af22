"""Streaming jobs for incoming customer records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, to_date, when
from pyspark.sql.streaming import StreamingQuery

from smelthouse.incremental.customers import RECENCY
from smelthouse.operators.joins import fetch_by_key, lookup, anti_join
from smelthouse.operators.latest import latest_per_key
from smelthouse.plans.silver import with_create_date, standardise_customers
from smelthouse.schemas import LOAD_DATE
from smelthouse.storage.scratch import materialize
from smelthouse.storage.upserts import upsert
from smelthouse.storage.warehouse import Warehouse
from smelthouse.streaming.runtime import (
    BATCH,
    append_batch,
    compact_when_due,
    start_job,
    state_on_disk,
)

CURRENT_CUSTOMERS = ("silver", "delivered_customers")
ARRIVALS = ("audit", "customer_arrivals")
HELD_LINES = ("bronze", "sales_of_new_customers")

# Audit column: the ID of the batch that matched an order line to its customer; null while pending.
RELEASED_IN = "dwh_released_in"


def start_customer_upsert(
    warehouse: Warehouse, deliveries: DataFrame
) -> StreamingQuery:
    """Start a stream that upserts each customer's latest cleaned record and record count.

    The state store holds the latest record per customer and emits only those updated in a batch.
    """
    table = warehouse.table(*CURRENT_CUSTOMERS)

    def write_batch(updates_df: DataFrame, _: int) -> None:
        upsert(table, with_create_date(standardise_customers(updates_df)), "cst_id")

    valid_df = deliveries.filter(isnotnull("cst_id"))
    latest_df = latest_per_key(valid_df, ["cst_id"], RECENCY, records_seen=count("*"))
    with state_on_disk(deliveries.sparkSession):
        return start_job(warehouse, "customer_upsert", latest_df, write_batch, "update")


def start_late_customer_match(
    warehouse: Warehouse,
    sales: DataFrame,
    customers: DataFrame,
    known_customers: DataFrame,
) -> StreamingQuery:
    """Buffer order lines for customers not in ``known_customers`` until their record arrives.

    Pending lines are stored in a table partition rather than in stream-stream join state, where a
    missing catch-all account would create a hot key. Each batch moves the lines that it matches
    into its own partition, in the same write that stores the remaining lines. Arrivals are looked
    up only for customers with pending lines.
    """
    arrivals_table = warehouse.table(*ARRIVALS)
    held_table = warehouse.table(*HELD_LINES)
    known_ids_df = known_customers.selectExpr("cst_id AS sls_cust_id")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        customers_df = batch_df.filter("NOT is_line").withColumnRenamed(
            LOAD_DATE, "arrived_at"
        )
        append_batch(
            arrivals_table,
            _get_earliest_arrivals(customers_df),
            batch_id,
            key="sls_cust_id",
        )
        batch_id_col = lit(batch_id).cast("bigint")
        lines_df = (
            batch_df.filter("is_line").drop("is_line").withColumn(BATCH, batch_id_col)
        )
        pending_df = anti_join(lines_df, known_ids_df, "sls_cust_id")
        if held_table.exists():
            # Select the lines that were pending before this batch, so that a replay is idempotent.
            was_pending = f"{BATCH} < {batch_id} AND coalesce({RELEASED_IN}, {batch_id}) = {batch_id}"
            pending_df = (
                held_table.read()
                .filter(was_pending)
                .drop(RELEASED_IN)
                .unionByName(pending_df)
            )
        released_in = when(isnotnull("arrived_at"), batch_id_col).alias(RELEASED_IN)
        pending_df = materialize(pending_df)
        arrivals_df = materialize(
            _get_earliest_arrivals(
                fetch_by_key(arrivals_table.read(), pending_df, "sls_cust_id")
            )
        )
        joined_df = lookup(pending_df, arrivals_df, "sls_cust_id", hot_in="rows")
        output_df = joined_df.select(*lines_df.columns, released_in)
        held_table.replace_partitions(output_df, RELEASED_IN, [batch_id, None])
        compact_when_due(held_table, RELEASED_IN, batch_id)

    events_df = sales.withColumn("is_line", lit(True)).unionByName(
        customers.selectExpr("cst_id AS sls_cust_id", LOAD_DATE, "false AS is_line"),
        allowMissingColumns=True,
    )
    valid_df = events_df.filter(isnotnull("sls_cust_id"))
    return start_job(warehouse, "late_customer_match", valid_df, write_batch)


def get_held_line_status(warehouse: Warehouse) -> DataFrame:
    """Classify each buffered line as ``ready`` at load time, ``released`` later or ``waiting``.

    The status is based on load timestamps rather than batch IDs, so an out-of-order customer record
    corrects it.
    """
    status = (
        when(isnull("arrived_at"), "waiting")
        .when(col("arrived_at") <= col(LOAD_DATE), "ready")
        .otherwise("released")
    )
    held_df = warehouse.read(*HELD_LINES)
    arrivals_df = _get_earliest_arrivals(warehouse.read(*ARRIVALS))
    return lookup(held_df, arrivals_df, "sls_cust_id", hot_in="rows").select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        to_date(LOAD_DATE).alias("load_day"),
        to_date("arrived_at").alias("customer_day"),
        status.alias("status"),
    )


def _get_earliest_arrivals(arrivals_df: DataFrame) -> DataFrame:
    return arrivals_df.groupBy("sls_cust_id").agg(
        F.min("arrived_at").alias("arrived_at")
    )
