"""Monthly sales totals, updated incrementally for new, late and corrected order lines.

The journal is append-only. A line that supersedes all earlier deliveries for its order and
product is appended along with the entry it reverses. The totals are then adjusted by the batch's
new entries minus its reversals. The journal is sorted by order, so a batch reads only the pages
that may contain its orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from smelthouse.incremental.batches import SOURCE_RECORD
from smelthouse.incremental.sales import LINE_KEY, ORDER_MONTH, latest_lines
from smelthouse.operators.joins import fetch_by_key
from smelthouse.storage.warehouse import Warehouse
from smelthouse.streaming.runtime import BATCH, append_batch, start_job

JOURNAL = ("silver", "delivered_sales_journal")
MONTHLY_TOTALS = ("gold", "monthly_delivered_sales")

# Audit columns: the entry that a line reverses, and the count of non-null amounts per month.
REVERSED = "dwh_reversed"
AMOUNT_COUNT = "dwh_amount_count"


def start_monthly_totals(warehouse: Warehouse, deliveries: DataFrame) -> StreamingQuery:
    """Maintain sales totals per order month, counting only the latest delivery of each line."""
    journal = warehouse.table(*JOURNAL)
    totals = warehouse.table(*MONTHLY_TOTALS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_id = f"batch {batch_id}"
        if totals.resume(run_id):
            return
        incoming = latest_lines(batch_df)
        existing = incoming.limit(0)
        if journal.exists():
            existing = fetch_by_key(
                journal.read().filter(col(BATCH) < batch_id), batch_df, LINE_KEY
            )
        append_batch(
            journal,
            _build_journal_entries(incoming, existing),
            batch_id,
            key=LINE_KEY[0],
        )

        metrics = _compute_deltas(journal.read().filter(col(BATCH) == batch_id))
        if totals.exists():
            metrics = totals.read().unionByName(metrics)
        totals.replace(_sum_monthly_totals(metrics), run_id=run_id)

    return start_job(warehouse, "monthly_totals", deliveries, write_batch)


def _build_journal_entries(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming lines that are new or supersede their key's current entry, with that entry."""
    entry = struct(SOURCE_RECORD, ORDER_MONTH, "sls_sales")
    current_entries = existing.groupBy(*LINE_KEY).agg(F.min(entry).alias(REVERSED))
    is_latest = f"{REVERSED} IS NULL OR {SOURCE_RECORD} < {REVERSED}.{SOURCE_RECORD}"
    return incoming.join(current_entries, list(LINE_KEY), "left").filter(is_latest)


def _compute_deltas(entries: DataFrame) -> DataFrame:
    def to_signed_deltas(lines: DataFrame, sign: int) -> DataFrame:
        return lines.selectExpr(
            f"{ORDER_MONTH} AS month",
            f"{sign} AS line_count",
            f"{sign} * sls_sales AS total_sales",
            f"IF(sls_sales IS NULL, 0, {sign}) AS {AMOUNT_COUNT}",
        )

    reversals = entries.filter(isnotnull(REVERSED)).select(f"{REVERSED}.*")
    return to_signed_deltas(entries, 1).unionByName(to_signed_deltas(reversals, -1))


def _sum_monthly_totals(metrics: DataFrame) -> DataFrame:
    """Sum by month, dropping months with no lines left. The total is null if no amounts remain."""
    return (
        metrics.groupBy("month")
        .agg(
            F.sum("line_count").alias("line_count"),
            when(F.sum(AMOUNT_COUNT) > 0, F.sum("total_sales")).alias("total_sales"),
            F.sum(AMOUNT_COUNT).alias(AMOUNT_COUNT),
        )
        .filter("line_count > 0")
    )
