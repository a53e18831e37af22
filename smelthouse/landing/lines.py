"""Helpers for extracting a landed file's source table, header and line content."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    get,
    left,
    length,
    lit,
    nullif,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StructField

from smelthouse.functions.csv_fields import Dialect
from smelthouse.functions.text import lower_ascii
from smelthouse.schemas import SOURCES

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def source_table() -> Column:
    """Return the source table name: the part of the file path before the first slash."""
    return substring_index("file_path", "/", 1)


def line_content() -> Column:
    """Strip a line's trailing carriage return and, on line 1, its byte-order mark (BOM)."""
    has_bom = (col("line_no") == 1) & col("line_text").startswith(_BYTE_ORDER_MARK)
    text = when(has_bom, substr("line_text", lit(2))).otherwise(col("line_text"))
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first line into ``names``, skipping empty or incorrectly quoted headers."""
    first_lines = lines.filter("line_no = 1").select(
        "file_path", line_content().alias("content")
    )
    names = when(col("content") != "", Dialect().split(col("content")))
    return first_lines.select("file_path", names.alias("names")).dropna()


def normalize_header_names(names_column: str) -> Column:
    """Lowercase an array of header names (ASCII only) for matching against schema columns."""
    return transform(names_column, lambda name: lower_ascii(name))


def expected_names() -> Column:
    """Return the source table's column names in order, or an empty array for an unknown source."""
    return _per_source_column(lambda field: field.name)


def expected_types() -> Column:
    """Return the data types of the columns in :func:`expected_names`."""
    return _per_source_column(lambda field: field.dataType.simpleString())


def expected_positions() -> Column:
    """Return the 1-based position in ``names`` of each of :func:`expected_names`; 0 if missing.

    Duplicate names resolve to their first occurrence.
    """
    return transform(
        expected_names(), lambda name: array_position("names", name).cast("int")
    )


def field_at(position: Column) -> Column:
    """Return the value at a 1-based position in ``fields``; null if empty or the position is 0."""
    return nullif(get("fields", position - 1), lit(""))


def _per_source_column(get_attribute: Callable[[StructField], str]) -> Column:
    when_clauses = " ".join(
        f"WHEN '{table}' THEN array({', '.join(repr(get_attribute(field)) for field in schema)})"
        for table, schema in SOURCES.items()
    )
    return expr(
        f"CASE substring_index(file_path, '/', 1) {when_clauses} ELSE array() END"
    )
