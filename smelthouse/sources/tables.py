"""Read source tables from a data directory with one ``<table>.parquet`` file or folder each."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smelthouse.schemas import DELIVERIES, SOURCES

# Default as-of date for jobs that read a data directory. It is fixed to keep runs reproducible.
DEFAULT_RUN_DATE = date(2025, 4, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source or delivery table using its declared schema."""
    return spark.read.schema((SOURCES | DELIVERIES)[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )
