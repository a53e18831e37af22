"""Small helpers for shaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode
from pyspark.sql.types import FractionalType, LongType, StructType

from smelthouse.functions.text import to_sql_literal
from smelthouse.functions.totals import sum_or_zero
from smelthouse.schemas import AUDIT_PREFIX

Label = str | tuple[str, ...]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def merge_totals_by_key(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union ``dfs`` and sum each non-key column by key, defaulting to 0. Null keys are kept."""
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    sums = [
        sum_or_zero(name).alias(name) for name in unioned.columns if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*sums)


def with_labels(rows: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify each row's source after a union."""
    return rows.selectExpr(
        *(f"{to_sql_literal(value)} AS {name}" for name, value in labels.items()), "*"
    )


def count_rows_by_label(
    labels: Sequence[str], **tables_by_column: Mapping[Label, DataFrame]
) -> DataFrame:
    """Count the rows of many tables in one query.

    Each keyword argument names a count column and maps labels to the tables to count. The result
    has one row per label, with the label's components in the ``labels`` columns.
    """

    def count_rows(rows: DataFrame, label: Label, column: str) -> DataFrame:
        values = (label,) if isinstance(label, str) else label
        return with_labels(
            rows.selectExpr(f"count(*) AS {column}"), **dict(zip(labels, values))
        )

    counts = (
        count_rows(rows, label, column)
        for column, tables in tables_by_column.items()
        for label, rows in tables.items()
    )
    return merge_totals_by_key(counts, labels)


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters don't re-evaluate it.

    Predicate pushdown inlines a plain expression into every filter pushed below it. Spark can't
    push a filter below the generator that produces the filtered column.
    """
    return explode(array(expr))


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``; a missing column is an error.

    Fractional values bound for a bigint column are rounded half to even, as a cast would truncate.
    """
    fractional = {
        field.name
        for field in rows.schema
        if isinstance(field.dataType, FractionalType)
    }
    to_round = fractional & {
        field.name for field in schema if field.dataType == LongType()
    }
    columns = [
        f"bround({name}) AS {name}" if name in to_round else name
        for name in schema.names
    ]
    return rows.selectExpr(*columns).to(schema)


def drop_audit_columns(rows: DataFrame) -> DataFrame:
    """Drop a stored table's audit columns, leaving only its business columns."""
    return rows.drop(*(name for name in rows.columns if name.startswith(AUDIT_PREFIX)))
