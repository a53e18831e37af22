"""Load files into bronze by auto-detecting their layout.

This recovers files that the strict load rejects entirely: those with semicolon delimiters, no
header, day-first dates or decimal amounts.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    expr,
    get,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    struct,
    to_variant_object,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import DataType, StructField, StructType

from smelthouse.concurrency import run_concurrently
from smelthouse.functions.csv_fields import BIGINT, ISO_DATE
from smelthouse.landing.detection import (
    DECIMAL,
    NOTATIONS,
    detect_layouts,
    merge_multiline_records,
    split_by_detected_dialect,
)
from smelthouse.landing.ingest import cast_accepted_rows
from smelthouse.landing.lines import (
    expected_names,
    expected_positions,
    expected_types,
    field_at,
    source_table,
)
from smelthouse.landing.validation import (
    ACCEPTED,
    EMPTY,
    HEADER_LINE,
    count_lines_by_verdict,
    rejected_lines,
)
from smelthouse.operators.joins import lookup
from smelthouse.plans.bronze import load_bronze
from smelthouse.schemas import MONEY_COLUMNS, SOURCES
from smelthouse.storage.scratch import materialize
from smelthouse.storage.warehouse import Warehouse

# The bronze table for files from unknown sources, and the audit column for fields that are not in
# the target table's schema.
UNKNOWN_SOURCES = "unknown_sources"
EXTRA_FIELDS = "dwh_other_fields"


def load_with_detected_layouts(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the bronze tables with the given files and return a per-file load report.

    Values in accepted lines are never dropped or rounded. A money column is widened to decimal if
    any file has fractional values in it, while ids, quantities and dates remain integers.
    Undeclared columns are stored as typed values in a variant. Lines that don't match their file's
    layout or these types are quarantined in ``audit.detected_rejects``, and the report is written
    to ``audit.detected_files``.
    """
    parsed_df = materialize(split_by_detected_dialect(merge_multiline_records(lines)))
    layouts = materialize(_with_column_mapping(detect_layouts(parsed_df)))
    validated_df = materialize(_validate(parsed_df.drop("delimiter", "quote"), layouts))

    source = col("source_table")
    tables = {
        name: cast_accepted_rows(
            validated_df.filter(source == name), schema, EXTRA_FIELDS
        )
        for name, schema in _widened_schemas(layouts).items()
    }
    unknown_df = validated_df.filter(~source.isin(*SOURCES))
    tables[UNKNOWN_SOURCES] = cast_accepted_rows(unknown_df, StructType(), EXTRA_FIELDS)
    write_quarantine = partial(
        warehouse.table("audit", "detected_rejects").replace,
        rejected_lines(validated_df),
    )
    run_concurrently(
        warehouse.spark, [partial(load_bronze, warehouse, tables), write_quarantine]
    )
    return warehouse.table("audit", "detected_files").replace(
        _build_load_report(validated_df, layouts)
    )


def _with_column_mapping(layouts: DataFrame) -> DataFrame:
    """Add each source column's position in the file and the notation used to parse it."""

    def resolve_notation(position: Column, index: Column) -> Column:
        detected_notation = get("notations", position - 1)
        declared_type = get(expected_types(), index)
        is_decimal_amount = detected_notation.isin(_get_notation_names(DECIMAL)) & get(
            expected_names(), index
        ).isin(*MONEY_COLUMNS)
        number_notation = when(is_decimal_amount, detected_notation).otherwise(
            BIGINT.name
        )
        date_notation = when(
            detected_notation.isin(_get_notation_names("date")), detected_notation
        ).otherwise(ISO_DATE.name)
        return when(declared_type == "bigint", number_notation).when(
            declared_type == "date", date_notation
        )

    mapped_df = layouts.withColumn("positions", expected_positions())
    return mapped_df.withColumn("readings", transform("positions", resolve_notation))


def _validate(parsed_df: DataFrame, layouts: DataFrame) -> DataFrame:
    has_type_error = size(array_compact("values")) < size(array_compact("texts"))
    verdict = (
        when(col("has_header") & (col("line_no") == 1), HEADER_LINE)
        .when(col("content") == "", EMPTY)
        .when(isnull("fields"), "quoting")
        .when(size("fields") != size("names"), "field_count")
        .when(col("fields") == col("header"), "repeated_header")
        .when(has_type_error, "type")
        .otherwise(ACCEPTED)
    )
    return (
        lookup(parsed_df, layouts, "file_path", hot_in="rows")
        .withColumn("texts", transform("positions", field_at))
        .withColumn("values", zip_with("texts", "readings", _standardise_value))
        .select(
            "file_path",
            "line_no",
            "line_text",
            "line_count",
            source_table().alias("source_table"),
            verdict.alias("verdict"),
            "values",
            _extra_fields().alias(EXTRA_FIELDS),
        )
    )


def _standardise_value(text: Column, notation_name: Column) -> Column:
    """Convert text to its canonical form, or null if it doesn't match the notation.

    Text is returned unchanged if ``notation_name`` is null.
    """
    value = when(notation_name.isNull(), text)
    for notation in NOTATIONS:
        value = value.when(notation_name == notation.name, notation.standardised(text))
    return value


def _extra_fields() -> Column:
    def build_map_entry(position: Column) -> Column:
        text = field_at(position)
        data_type = get("types", position - 1)
        canonical_value = _standardise_value(text, get("notations", position - 1))
        cast_exprs = [
            when(
                data_type == type_name, canonical_value.cast(type_name).cast("variant")
            )
            for type_name in dict.fromkeys(notation.data_type for notation in NOTATIONS)
        ]
        return struct(
            get("names", position - 1), coalesce(*cast_exprs, text.cast("variant"))
        )

    extra_positions = array_except(sequence(lit(1), size("names")), "positions")
    fields_by_name = map_from_entries(transform(extra_positions, build_map_entry))
    return when(size(extra_positions) > 0, to_variant_object(fields_by_name))


def _widened_schemas(layouts: DataFrame) -> dict[str, StructType]:
    """Return the source schemas, widened to decimal wherever any file has fractional amounts."""
    columns = layouts.select(source_table().alias("table"), posexplode("readings"))
    decimal_columns = columns.filter(
        col("col").isin(_get_notation_names(DECIMAL))
    ).select("table", "pos")
    columns_to_widen = set(map(tuple, decimal_columns.distinct().collect()))
    decimal_type = DataType.fromDDL(DECIMAL)
    return {
        table: StructType(
            [
                (
                    StructField(field.name, decimal_type)
                    if (table, index) in columns_to_widen
                    else field
                )
                for index, field in enumerate(schema)
            ]
        )
        for table, schema in SOURCES.items()
    }


def _build_load_report(validated_df: DataFrame, layouts: DataFrame) -> DataFrame:
    column_definitions = expr(
        "zip_with(names, types, (name, type) -> concat_ws(' ', name, type))"
    )
    date_formats = array_intersect("notations", lit(_get_notation_names("date")))
    return (
        count_lines_by_verdict(
            validated_df, F.sum(col("line_count") - 1).alias("continued_lines")
        )
        .join(layouts, "file_path", "left")
        .select(
            "file_path",
            "source_table",
            "delimiter",
            "quote",
            coalesce("has_header", lit(False)).alias("has_header"),
            get(date_formats, 0).alias("date_format"),
            array_join(column_definitions, ", ").alias("detected_columns"),
            "loaded_rows",
            "rejected_lines",
            "empty_lines",
            "continued_lines",
        )
    )


def _get_notation_names(data_type: str) -> list[str]:
    return [notation.name for notation in NOTATIONS if notation.data_type == data_type]
