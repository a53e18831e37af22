"""Detect the layout of landed files: delimiter, quote character, header, types and date format.

Detection aggregates over every line of a file, so it tolerates malformed lines and scales to
large files.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    explode,
    expr,
    first,
    forall,
    get,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from smelthouse.functions.csv_fields import BIGINT, BOOLEAN, ISO_DATE, Dialect, Notation
from smelthouse.landing.lines import (
    expected_names,
    line_content,
    normalize_header_names,
)
from smelthouse.operators.joins import lookup
from smelthouse.storage.scratch import materialize

# Type for fractional numbers, wide enough to also hold any bigint.
DECIMAL = "decimal(38,18)"

# Candidates in priority order: ties resolve to the earlier entry.
DIALECTS = tuple(Dialect(delimiter, quote) for delimiter in ",;\t|" for quote in "\"'")
NOTATIONS = (
    BOOLEAN,
    BIGINT,
    Notation("decimal point", DECIMAL, r"-?[0-9]{1,19}(\.[0-9]{1,18})?"),
    Notation("decimal comma", DECIMAL, "(-?[0-9]{1,19})(?:,([0-9]{1,18}))?", "$1.$2"),
    ISO_DATE,
    Notation(
        "dd.mm.yyyy", "date", r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})", "$3-$2-$1"
    ),
    Notation("dd/mm/yyyy", "date", "([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "$3-$2-$1"),
    Notation("mm/dd/yyyy", "date", "([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "$3-$1-$2"),
    Notation("yyyy/mm/dd", "date", "([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", "$1-$2-$3"),
)

# Minimum fraction of a column's values that must match one notation to infer its type.
MIN_TYPE_MATCH_RATIO = 0.9

# If a quote isn't closed within this many lines, its opening line is rejected as malformed.
_MAX_LINES_PER_VALUE = 1000


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each record that has line breaks inside double quotes into a single row.

    The row keeps the first line's number, and ``line_count`` is the number of lines it spans. Only
    lines that open or close a multiline value are sorted, within overlapping buckets of each file.
    """
    dialects = [dialect for dialect in DIALECTS if dialect.quote == '"']
    content = line_content()
    boundaries_df = lines.filter(col("line_text").contains('"')).select(
        "file_path",
        "line_no",
        reduce(or_, (dialect.opens_value(content) for dialect in dialects)).alias(
            "opens"
        ),
        reduce(or_, (dialect.closes_value(content) for dialect in dialects)).alias(
            "closes"
        ),
    )
    bucket = expr(f"line_no div {_MAX_LINES_PER_VALUE} + shift")
    window_spec = Window.partitionBy("file_path", bucket).orderBy("line_no")
    last_line = lead(when(col("closes"), col("line_no"))).over(window_spec)
    opened_at = lag(when(col("opens"), col("line_no"))).over(window_spec)
    spans_df = materialize(
        boundaries_df.filter("opens OR closes")
        .withColumn("shift", explode(lit([-1, 0, 1])))
        .withColumns({"last_line": last_line, "opened_at": opened_at})
        .filter(
            f"shift = 0 AND opens AND last_line - line_no <= {_MAX_LINES_PER_VALUE}"
        )
        .filter(
            f"(closes AND line_no - opened_at <= {_MAX_LINES_PER_VALUE}) IS NOT TRUE"
        )
        .withColumnRenamed("line_no", "first")
        .select(
            "file_path",
            "first",
            explode(sequence("first", "last_line")).alias("line_no"),
        )
    )
    single_line_df = lines.withColumn("line_count", lit(1).cast("bigint"))
    if spans_df.isEmpty():
        return single_line_df
    join_keys = ["file_path", "line_no"]
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    merged_df = (
        lines.join(spans_df, join_keys)
        .groupBy("file_path", col("first").alias("line_no"))
        .agg(
            array_join(sorted_lines, "\n").alias("line_text"),
            count("*").alias("line_count"),
        )
    )
    return single_line_df.join(spans_df, join_keys, "left_anti").unionByName(merged_df)


def split_by_detected_dialect(lines: DataFrame) -> DataFrame:
    """Add each line's ``content`` and split it into ``fields`` using the file's detected dialect.

    Also adds the file's ``delimiter``, ``quote`` and ``usual_width`` (most common field count).
    """
    content_df = lines.withColumn("content", line_content())
    content = col("content")
    fields = coalesce(
        *(
            when(col("dialect") == index, dialect.split(content))
            for index, dialect in enumerate(DIALECTS)
        )
    )
    dialect_columns = {
        "delimiter": get(lit([dialect.delimiter for dialect in DIALECTS]), "dialect"),
        "quote": get(lit([dialect.quote for dialect in DIALECTS]), "dialect"),
    }
    return (
        lookup(
            content_df,
            materialize(_detect_dialects(content_df)),
            "file_path",
            hot_in="rows",
        )
        .withColumn("fields", when(content != "", fields))
        .withColumns(dialect_columns)
        .drop("dialect")
    )


def _detect_dialects(content_df: DataFrame) -> DataFrame:
    """Select the dialect with the highest modal field count for each file.

    Dialects take priority if that count matches the first line or a majority of lines.
    """
    content = col("content")
    parse_results = [
        struct(
            dialect.width(content).alias("width"),
            content.contains(dialect.quote).alias("is_quoted"),
        )
        for dialect in DIALECTS
    ]
    width_counts = (
        content_df.filter(content != "")
        .select("*", posexplode(array(*parse_results)).alias("dialect", "reading"))
        .groupBy("file_path", "dialect", "reading.width")
        .agg(
            count("*").alias("lines"),
            bool_or(col("line_no") == 1).alias("has_first"),
            count_if("reading.is_quoted").alias("quoted"),
        )
    )
    width_score = when(
        isnotnull("width"), struct("lines", "has_first", "width", "quoted")
    )
    dialect_stats = width_counts.groupBy("file_path", "dialect").agg(
        F.max(width_score).alias("usual"), F.sum("lines").alias("lines")
    )
    dialect_score = expr(
        "struct(usual.has_first OR 2 * usual.lines > lines, usual.width, usual.quoted, -dialect)"
    )
    return dialect_stats.groupBy("file_path").agg(
        max_by("dialect", dialect_score).alias("dialect"),
        max_by("usual.width", dialect_score).alias("usual_width"),
    )


def detect_layouts(parsed_df: DataFrame) -> DataFrame:
    """Detect each file's layout from the output of :func:`split_by_detected_dialect`.

    Returns one row per file that has a parsable line, with ``has_header`` and the columns'
    ``names``, ``types`` and most common ``notations``. A headerless file uses its source table's
    column names if the column counts match, and numbered names otherwise.
    """
    columns = sort_array(
        collect_list(struct("position", "first", "notation", "data_type"))
    )
    file_profiles = (
        _profile_columns(parsed_df)
        .groupBy("file_path")
        .agg(
            *(
                first(name).alias(name)
                for name in ("delimiter", "quote", "usual_width")
            ),
            count("first").cast("int").alias("first_width"),
            columns.alias("columns"),
        )
    )
    first_line = F.slice("columns.first", 1, "first_width")
    width = when(col("has_header"), col("first_width")).otherwise(col("usual_width"))
    return (
        file_profiles.withColumns(
            {"first_line": first_line, "expected": expected_names()}
        )
        .withColumn("has_header", _first_line_is_header())
        .withColumn("columns", F.slice("columns", 1, width))
        .select(
            "file_path",
            "delimiter",
            "quote",
            "has_header",
            when(col("has_header"), col("first_line")).alias("header"),
            _column_names().alias("names"),
            col("columns.data_type").alias("types"),
            col("columns.notation").alias("notations"),
        )
    )


def _profile_columns(parsed_df: DataFrame) -> DataFrame:
    """Return each file column's line 1 value and its most common notation on the other lines."""
    group_keys = ["file_path", "delimiter", "quote", "usual_width", "position"]
    fields_df = parsed_df.selectExpr("*", "posexplode(fields) AS (position, field)")
    first_line_df = fields_df.filter("line_no = 1").selectExpr(
        *group_keys, "field AS first"
    )
    notation_scores = [
        struct(
            count_if(_matches_notation(notation)).alias("values"),
            lit(-index).alias("preference"),
            lit(notation.name).alias("notation"),
            lit(notation.data_type).alias("data_type"),
        )
        for index, notation in enumerate(NOTATIONS)
    ]
    column_stats = (
        fields_df.filter("line_no != 1 AND size(fields) = usual_width")
        .withColumn("kind", _classify_field())
        .groupBy(group_keys)
        .agg(
            expr("count_if(field != '') AS values"),
            greatest(*notation_scores).alias("best"),
        )
    )
    meets_threshold = f"best.values >= greatest({MIN_TYPE_MATCH_RATIO} * values, 1)"
    return column_stats.join(first_line_df, group_keys, "full").selectExpr(
        *group_keys,
        "first",
        "IF(best.values > 0, best.notation, NULL) AS notation",
        f"IF({meets_threshold}, best.data_type, 'string') AS data_type",
    )


def _classify_field() -> Column:
    """Classify a field so the common cases, integers and plain text, skip per-notation checks."""
    combined_pattern = "|".join(f"(?:{notation.pattern})" for notation in NOTATIONS)
    return (
        when(col("field").rlike(r"\A-?[0-9]{1,15}\z"), "whole number")
        .when(col("field").rlike(rf"\A(?:{combined_pattern})\z"), "other value")
        .otherwise("word")
    )


def _matches_notation(notation: Notation) -> Column:
    is_numeric = notation.data_type in ("bigint", DECIMAL)
    return when(col("kind") == "whole number", is_numeric).when(
        col("kind") == "other value", notation.fits(col("field"))
    )


def _first_line_is_header() -> Column:
    """Return whether line 1 names an expected column or is all text in a file with typed columns.

    If every column is a string, an all-text line is only enough for an unknown source. A header
    from a known source is expected to contain at least one of its column names.
    """

    def is_plain_text(field: Column) -> Column:
        parsed_value = coalesce(
            *(notation.standardised(field) for notation in NOTATIONS)
        )
        return (field != "") & parsed_value.isNull()

    is_all_text = (col("first_width") > 0) & forall("first_line", is_plain_text)
    has_typed_column = exists(
        "columns.data_type", lambda data_type: data_type != "string"
    )
    return arrays_overlap(normalize_header_names("first_line"), "expected") | (
        is_all_text & (has_typed_column | (size("expected") == 0))
    )


def _column_names() -> Column:
    header_names = normalize_header_names("first_line")
    has_expected_width = size("columns") == size("expected")

    def resolve_name(_: Column, index: Column) -> Column:
        is_first_occurrence = (
            array_position(header_names, header_names[index]) == index + 1
        )
        return (
            when(
                col("has_header") & (header_names[index] != "") & is_first_occurrence,
                header_names[index],
            )
            .when(~col("has_header") & has_expected_width, get("expected", index))
            .otherwise(concat(lit("COLUMN_"), (index + 1).cast("string")))
        )

    return transform("columns", resolve_name)
