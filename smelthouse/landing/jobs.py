"""Landing jobs that read the ``landing_lines`` table from a data directory.

Jobs that write tables use ``warehouse``, or a new scratch warehouse if none is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smelthouse.landing import inference, ingest, validation
from smelthouse.landing.autoload import load_with_detected_layouts
from smelthouse.schemas import LANDING_LINES, SALES, SOURCES
from smelthouse.sources.tables import read_table
from smelthouse.storage.warehouse import Warehouse


def landing_rejected_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate files from all sources and quarantine invalid lines with their rejection reason."""
    warehouse = warehouse or Warehouse.scratch(spark)
    validated_df = validation.validate_lines(read_table(spark, data_dir, LANDING_LINES))
    return warehouse.table("audit", "rejected_lines").replace(
        validation.rejected_lines(validated_df)
    )


def landing_sales_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load sales files into bronze by header name and return the rows with their lineage."""
    warehouse = warehouse or Warehouse.scratch(spark)
    lines = read_table(spark, data_dir, LANDING_LINES)
    ingest.ingest_files(
        warehouse, lines.filter(col("file_path").startswith(f"{SALES}/")), [SALES]
    )
    lineage_exprs = [
        col(audit_name).alias(name)
        for name, audit_name in ingest.LINEAGE_COLUMNS.items()
    ]
    return warehouse.read("bronze", SALES).select(*lineage_exprs, *SOURCES[SALES].names)


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all of its values."""
    return inference.column_types(read_table(spark, data_dir, LANDING_LINES))


def landing_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns where each file's header differs from the schema that silver expects."""
    return validation.detect_header_drift(read_table(spark, data_dir, LANDING_LINES))


def landing_autodetect_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load files of unknown layout into bronze, and report each file's layout and line counts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return load_with_detected_layouts(
        warehouse, read_table(spark, data_dir, LANDING_LINES)
    )
