"""Validate landed files against the schema of their source table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_remove,
    coalesce,
    col,
    count_if,
    isnull,
    size,
    transform,
    when,
    zip_with,
)

from smelthouse.functions.csv_fields import BIGINT, ISO_DATE, Dialect
from smelthouse.landing.lines import (
    expected_names,
    expected_positions,
    expected_types,
    field_at,
    parse_headers,
    line_content,
    normalize_header_names,
    source_table,
)
from smelthouse.operators.frames import prevent_inlining
from smelthouse.operators.joins import lookup
from smelthouse.storage.scratch import materialize

# Verdicts for lines that are not rejected. Any other verdict is a rejection reason.
HEADER_LINE = "header_line"
EMPTY = "empty"
ACCEPTED = "accepted"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``source_table`` and ``verdict`` to every line, and parse ``values`` for accepted lines.

    ``values`` holds the text for each column of the source table, matched case-insensitively by
    header name. A rejected line gets the first of these verdicts that applies:

    * ``header``: the source is unknown, or the header is missing, has malformed quoting or matches
      no expected column;
    * ``quoting``: the line has malformed quoting;
    * ``field_count``: the line has more or fewer fields than the header;
    * ``type``: a numeric or date field cannot be parsed.
    """
    layouts = (
        parse_headers(lines)
        .withColumn("names", normalize_header_names("names"))
        .withColumn("positions", expected_positions())
        .select("file_path", size("names").alias("width"), "positions")
        .filter(array_max("positions") > 0)
    )
    verdict = (
        when(col("line_no") == 1, HEADER_LINE)
        .when(col("content") == "", EMPTY)
        .when(isnull("width"), "header")
        .when(isnull("fields"), "quoting")
        .when(size("fields") != col("width"), "field_count")
        .when(
            array_contains(zip_with("values", expected_types(), _matches_type), False),
            "type",
        )
        .otherwise(ACCEPTED)
    )
    return (
        lookup(lines, materialize(layouts), "file_path", hot_in="rows")
        .withColumn("content", line_content())
        .withColumn("fields", Dialect().split(col("content")))
        .withColumn("values", transform("positions", field_at))
        .withColumn("verdict", prevent_inlining(verdict))
        .select(
            *lines.columns, source_table().alias("source_table"), "verdict", "values"
        )
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected lines with their original text and rejection reason."""
    rejected = validated.filter(~col("verdict").isin(HEADER_LINE, EMPTY, ACCEPTED))
    return rejected.selectExpr("file_path", "line_no", "verdict AS reason", "line_text")


def count_lines_by_verdict(validated: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count loaded, rejected and empty non-header lines per file, and compute ``extra_aggs``."""
    verdict = col("verdict")
    return validated.groupBy("file_path", "source_table").agg(
        count_if(verdict == ACCEPTED).alias("loaded_rows"),
        count_if(~verdict.isin(HEADER_LINE, EMPTY, ACCEPTED)).alias("rejected_lines"),
        count_if(verdict == EMPTY).alias("empty_lines"),
        *extra_aggs,
    )


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Return the columns that are ``missing``, ``unexpected`` or ``moved`` in each file's header.

    Order is compared only among columns present in both the header and the table, so adding or
    removing a column doesn't flag the others as moved.
    """
    header_names = array_distinct(array_remove(normalize_header_names("names"), ""))
    files = (
        lines.select("file_path")
        .distinct()
        .join(parse_headers(lines), "file_path", "left")
        .select(
            "file_path",
            coalesce(header_names, array()).alias("found"),
            expected_names().alias("expected"),
        )
    )
    changes = """
        map(
            'missing', array_except(expected, found),
            'unexpected', array_except(found, expected),
            'moved', filter(
                array_intersect(expected, found),
                (name, rank) -> name != array_intersect(found, expected)[rank]
            )
        )
    """
    by_change = files.selectExpr("file_path", f"explode({changes}) AS (change, names)")
    return by_change.selectExpr("file_path", "explode(names) AS column_name", "change")


def _matches_type(value: Column, data_type: Column) -> Column:
    is_valid = when(data_type == "bigint", BIGINT.fits(value)).when(
        data_type == "date", ISO_DATE.fits(value)
    )
    return value.isNull() | is_valid.otherwise(True)
