"""Table checksums for verifying that two loads match without a row-by-row comparison."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, format_string, isnull, xxhash64

from smelthouse.operators.frames import with_labels, union_all, drop_audit_columns


def compute_fingerprints(**layers: Mapping[str, DataFrame]) -> DataFrame:
    """Compute a row count and checksum per layer and table, scanning each table once.

    The checksum is based on the sum of row hashes over the business columns. It detects changed
    values and duplicate rows, but ignores row order, column order and audit columns.
    """
    return union_all(
        with_labels(_compute_table_fingerprint(df), layer=layer, table_name=name)
        for layer, tables in layers.items()
        for name, df in tables.items()
    )


def _compute_table_fingerprint(df: DataFrame) -> DataFrame:
    columns = sorted(drop_audit_columns(df).columns)
    # xxhash64 skips nulls, so include null flags to capture which columns are null.
    row_hash = xxhash64(*columns, *map(isnull, columns))
    checksum = xxhash64(F.sum(row_hash.cast("decimal(38, 0)")))
    return df.agg(
        count("*").alias("row_count"),
        format_string("%016x", checksum).alias("fingerprint"),
    )
