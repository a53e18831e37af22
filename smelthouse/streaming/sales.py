"""Streaming jobs for order line deliveries."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, to_date
from pyspark.sql.streaming import StreamingQuery

from smelthouse.plans import gold
from smelthouse.plans.silver import clean_sales
from smelthouse.quality import checks
from smelthouse.schemas import LOAD_DATE, SALES, SOURCES
from smelthouse.storage.warehouse import Warehouse
from smelthouse.streaming.runtime import append_batch, start_job, state_on_disk

DISTINCT_LINES = ("bronze", "distinct_sales_deliveries")
STREAMED_FACT = ("gold", "fact_delivered_sales")
DAILY_QUALITY_ISSUES = ("audit", "daily_sales_faults")

# Alert when more than 1/N of a day's order lines have an inconsistent amount.
ALERT_RATE_DENOMINATOR = 10


def start_deduplication(warehouse: Warehouse, deliveries: DataFrame) -> StreamingQuery:
    """Append the first occurrence of each raw line to bronze, however late duplicates arrive.

    Unlike ``dropDuplicates``, an aggregation combines duplicates map-side before the shuffle.
    The state tracks the timestamps of the first and latest batches containing each line, and a
    line is new if the two are equal.
    """
    dedup_columns = SOURCES[SALES].names
    first_seen = (
        deliveries.withColumn("batch_time", current_timestamp())
        .groupBy(dedup_columns)
        .agg(
            F.min(LOAD_DATE).alias(LOAD_DATE),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .drop("is_new")
    )
    write_batch = partial(append_batch, warehouse.table(*DISTINCT_LINES))
    with state_on_disk(deliveries.sparkSession):
        return start_job(
            warehouse, "sales_deduplication", first_seen, write_batch, "update"
        )


def start_fact_load(warehouse: Warehouse, deliveries: DataFrame) -> StreamingQuery:
    """Clean incoming order lines, look up their dimension keys and append to the fact table."""
    table = warehouse.table(*STREAMED_FACT)

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        facts = gold.build_fact(
            lines, *gold.read_current_dimensions(warehouse), keep=["load_day"]
        )
        append_batch(table, facts, batch_id)

    cleaned = clean_sales(deliveries).withColumn("load_day", to_date(LOAD_DATE))
    return start_job(warehouse, "fact_load", cleaned, write_batch)


def start_quality_monitor(
    warehouse: Warehouse, deliveries: DataFrame
) -> StreamingQuery:
    """Count quality issues in raw lines per load day and flag days above the alert threshold."""
    daily_issues = (
        deliveries.groupBy(to_date(LOAD_DATE).alias("load_day"))
        .agg(
            count("*").alias("row_count"),
            count_if(checks.has_implausible_order_date()).alias("bad_order_dates"),
            count_if(checks.is_out_of_sequence()).alias("bad_sequences"),
            count_if(checks.has_inconsistent_amount()).alias("bad_amounts"),
        )
        .withColumn(
            "alert", col("bad_amounts") * ALERT_RATE_DENOMINATOR > col("row_count")
        )
    )
    table = warehouse.table(*DAILY_QUALITY_ISSUES)
    return start_job(
        warehouse,
        "quality_monitor",
        daily_issues,
        lambda df, _: table.replace(df),
        "complete",
    )
