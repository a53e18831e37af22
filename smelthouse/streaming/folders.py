"""Registry of streaming jobs by name, each started on an input folder.

Landing CSV files can be anywhere under ``<folder>/<source table>``. Deliveries are Parquet files
under ``<folder>/<delivery table>``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from smelthouse.schemas import CUSTOMER_DELIVERIES, CUSTOMERS, SALES_DELIVERIES
from smelthouse.storage.warehouse import Warehouse
from smelthouse.streaming import customers, landing, sales, totals
from smelthouse.streaming.runtime import watch_deliveries


def _read_delivery_stream(warehouse: Warehouse, folder: str, table: str) -> DataFrame:
    return watch_deliveries(warehouse.spark, f"{folder}/{table}", table)


def _start_delivery_job(
    job: Callable[[Warehouse, DataFrame], StreamingQuery],
    table: str,
    warehouse: Warehouse,
    folder: str,
) -> StreamingQuery:
    return job(warehouse, _read_delivery_stream(warehouse, folder, table))


def _start_late_customer_match(warehouse: Warehouse, folder: str) -> StreamingQuery:
    return customers.start_late_customer_match(
        warehouse,
        _read_delivery_stream(warehouse, folder, SALES_DELIVERIES),
        _read_delivery_stream(warehouse, folder, CUSTOMER_DELIVERIES),
        known_customers=warehouse.read("bronze", CUSTOMERS),
    )


STREAMS: dict[str, Callable[[Warehouse, str], StreamingQuery]] = {
    "landing_files": landing.start_folder_ingest,
    "sales_dedup": partial(
        _start_delivery_job, sales.start_deduplication, SALES_DELIVERIES
    ),
    "fact_sales": partial(_start_delivery_job, sales.start_fact_load, SALES_DELIVERIES),
    "monthly_sales": partial(
        _start_delivery_job, totals.start_monthly_totals, SALES_DELIVERIES
    ),
    "sales_quality_monitor": partial(
        _start_delivery_job, sales.start_quality_monitor, SALES_DELIVERIES
    ),
    "customer_upsert": partial(
        _start_delivery_job, customers.start_customer_upsert, CUSTOMER_DELIVERIES
    ),
    "late_customer_match": _start_late_customer_match,
}
