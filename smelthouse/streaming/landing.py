"""Streaming ingestion of landing CSV files into bronze."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from smelthouse.landing.ingest import ingest_files
from smelthouse.sources.text_lines import number_lines, watch_landing_folder
from smelthouse.storage.warehouse import Warehouse
from smelthouse.streaming.runtime import start_job


def start_line_ingest(warehouse: Warehouse, lines: DataFrame) -> StreamingQuery:
    """Ingest each file once from a stream of numbered lines. A file must not span micro-batches."""
    return start_job(
        warehouse, "line_ingest", lines, lambda df, _: ingest_files(warehouse, df)
    )


def start_folder_ingest(warehouse: Warehouse, folder: str) -> StreamingQuery:
    """Ingest new files from a landing folder. Move files there only once fully written."""
    lines = watch_landing_folder(warehouse.spark, folder)
    return start_job(
        warehouse,
        "folder_ingest",
        lines,
        lambda df, _: ingest_files(warehouse, number_lines(df)),
    )
