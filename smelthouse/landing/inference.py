"""Schema inference for comma-separated files, based on a full scan of their values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from smelthouse.functions.csv_fields import Dialect, narrowest_type
from smelthouse.landing.lines import parse_headers, line_content
from smelthouse.operators.joins import lookup
from smelthouse.storage.scratch import materialize


def column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every value, for each file and header position.

    Lines with malformed quoting or a different field count from the header are ignored.
    Files without a parsable header produce no rows.
    """
    headers = materialize(parse_headers(lines))
    header_widths = headers.selectExpr("file_path", "size(names) AS width")
    fields = when(col("content") != "", Dialect().split(col("content")))
    fields_df = (
        lookup(
            lines.filter("line_no != 1"),
            header_widths,
            "file_path",
            "inner",
            hot_in="rows",
        )
        .withColumn("content", line_content())
        .withColumn("fields", fields)
        .selectExpr("file_path", "posexplode(IF(size(fields) = width, fields, NULL))")
        .filter("col != ''")
    )
    inferred_types = fields_df.groupBy("file_path", "pos").agg(
        narrowest_type(col("col")).alias("data_type"), count("*").alias("value_count")
    )
    return (
        headers.selectExpr("file_path", "posexplode(names)")
        .join(inferred_types, ["file_path", "pos"], "left")
        .selectExpr(
            "file_path",
            "pos + 1 AS position",
            "nullif(col, '') AS column_name",
            "coalesce(data_type, 'string') AS data_type",
            "coalesce(value_count, 0) AS value_count",
        )
    )
