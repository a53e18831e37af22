"""Equi-joins with size-aware broadcasting and skew handling.

A side counts as small if its size is within ``spark.sql.autoBroadcastJoinThreshold``:

* A small ``table`` is broadcast.
* If only ``rows`` is small, as in a micro-batch, ``table`` is first pruned to the matching keys.
* Otherwise both sides are shuffled, and the rows of each hot key are salted.

Spark knows the size of a stored or materialized table and overestimates it after a join, so pass
the former where a broadcast is likely. Hot key detection evaluates a side one extra time, and
salting reads every column, so pass inputs that are cheap to compute and select their columns first.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, isnotnull, isnull, lit

from smelthouse.functions.text import to_sql_literal
from smelthouse.operators.packed_join import packed_join, should_use_packed_join
from smelthouse.operators.salting import explode_salts, assign_salt, salt_counts
from smelthouse.operators.sizing import estimate_task_count
from smelthouse.storage.scratch import materialize

# Limit on the number of batch keys pushed down as a filter to the scan of a stored table.
_MAX_PUSHDOWN_KEYS = 10_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: Literal["left", "inner"] = "left",
    keys_like: DataFrame | None = None,
    hot_in: Literal["rows", "both"] = "both",
    packed: bool = False,
) -> DataFrame:
    """Join each row to every row of ``table`` that has the same join key.

    ``hot_in`` names the sides to check for hot keys; a table that is unique or aggregated by the
    key needs no check. ``keys_like`` is a cheaper DataFrame that contains all the keys of ``rows``,
    such as the input of an earlier lookup.

    ``packed`` shuffles large sides as compressed columnar blocks. That prevents predicate pushdown
    and column pruning, so it suits results that are used in full.
    """
    keys = _normalize_join_keys(on)
    keys_like = rows if keys_like is None else keys_like
    table = _prune_lookup_table(table, keys_like, keys)
    if fits_broadcast(table):
        return rows.join(broadcast(table), keys, how)

    join, spark = type(rows).join, rows.sparkSession
    if packed and should_use_packed_join(
        spark, row_count := keys_like.count() + table.count()
    ):
        join = partial(packed_join, tasks=estimate_task_count(spark, row_count))

    table = table.dropna(subset=keys)
    left, right, salt_cols = _salt_hot_keys(rows, table, keys, keys_like)
    num_copies = salt_counts(table, keys) if hot_in == "both" else None
    if num_copies is None:
        return join(left, right, [*keys, *salt_cols], how).drop(*salt_cols)

    left = left.withColumn("_copies", num_copies).withColumn(
        "_copy", explode_salts(col("_copies"))
    )
    right = right.withColumns(
        {"_copy": assign_salt(table, num_copies), "_found": lit(True)}
    )
    joined = join(left, right, [*keys, *salt_cols, "_copy"], how)
    # Rows are only replicated for keys in the table, so unmatched copies aren't real outer rows.
    return joined.filter("_found OR _copies = 1").drop(
        *salt_cols, "_copy", "_copies", "_found"
    )


def semi_join(rows: DataFrame, table: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose join key occurs in ``table``."""
    return _filter_by_keys(rows, table, _normalize_join_keys(on), "left_semi")


def fetch_by_key(
    stored: DataFrame, batch: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Run a :func:`semi_join` on a large table whose files are sorted by the first join key.

    That key must be a string or bigint. For a small batch, its values are pushed down to the scan,
    which skips the files and pages that can't contain them. A larger batch causes a full scan.
    """
    sort_key = _normalize_join_keys(on)[0]
    if not fits_broadcast(stored):
        values = [
            value
            for (value,) in batch.select(sort_key)
            .dropna()
            .distinct()
            .take(_MAX_PUSHDOWN_KEYS)
        ]
        if 0 < len(values) < _MAX_PUSHDOWN_KEYS:
            literals = (
                to_sql_literal(key) if isinstance(key, str) else f"{key}L"
                for key in values
            )
            stored = stored.filter(f"{sort_key} IN ({', '.join(literals)})")
    return semi_join(stored, batch, on)


def anti_join(rows: DataFrame, table: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose join key is null or doesn't occur in ``table``."""
    return _filter_by_keys(rows, table, _normalize_join_keys(on), "left_anti")


def flag_unmatched(
    rows: DataFrame, references: Mapping[str, DataFrame], flag_col: str
) -> DataFrame:
    """Add a flag that is true if any foreign key is null or missing from its reference table.

    ``references`` maps each foreign key column to a single-column table of its valid values.
    """
    flagged = rows.withColumn(flag_col, lit(False))
    for column, reference in references.items():
        reference = reference.toDF(column)
        if fits_broadcast(reference):
            lookup_keys = reference.distinct()
            is_unmatched = isnull("_listed")
        else:
            lookup_keys = _find_unmatched_keys(rows, reference, column)
            is_unmatched = isnotnull("_listed")
        markers = lookup_keys.withColumn("_listed", lit(True))
        flagged = (
            lookup(flagged, markers, column, keys_like=rows, hot_in="rows")
            .withColumn(flag_col, col(flag_col) | isnull(column) | is_unmatched)
            .drop("_listed")
        )
    return flagged.select(*rows.columns, flag_col)


def not_in(rows: DataFrame, column: str, reference: DataFrame) -> DataFrame:
    """Filter rows with SQL ``column NOT IN reference`` semantics; ``reference`` has one column.

    Returns every row if ``reference`` is empty, none if it contains a null, and otherwise the rows
    with an unmatched non-null value. Spark's own ``NOT IN`` broadcasts ``reference`` at any size.
    """
    reference = reference.toDF(column)
    row_count, non_null_count = reference.agg(count("*"), count(column)).first()
    if row_count == 0:
        return rows
    if non_null_count < row_count:
        return rows.filter(lit(False))
    if fits_broadcast(reference) or fits_broadcast(rows):
        return anti_join(rows.filter(isnotnull(column)), reference, column)
    return semi_join(rows, _find_unmatched_keys(rows, reference, column), column)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasts are disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast threshold."""
    threshold = broadcast_limit(table.sparkSession)
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def _filter_by_keys(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    table_keys = (
        _prune_lookup_table(table.selectExpr(*keys), rows, keys).dropna().distinct()
    )
    if fits_broadcast(table_keys):
        filtered = rows.join(broadcast(table_keys), keys, how)
    else:
        left, right, salt_cols = _salt_hot_keys(rows, table_keys, keys, keys_like=rows)
        filtered = left.join(right, [*keys, *salt_cols], how)
    return filtered.selectExpr(*(f"`{name}`" for name in rows.columns))


def _find_unmatched_keys(rows: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Materialize the distinct non-null values of ``column`` that are missing from ``table``.

    Only distinct keys are shuffled. Unmatched keys are rare, so their rows can usually be found
    with a broadcast join even when ``table`` is far too large to broadcast.
    """
    row_keys, table_keys = (
        side.select(column).dropna().distinct() for side in (rows, table)
    )
    return materialize(row_keys.join(table_keys, column, "left_anti"))


def _prune_lookup_table(
    table: DataFrame, rows: DataFrame, keys: list[str]
) -> DataFrame:
    """Prune a large table to the join keys of a small DataFrame, with one scan and no shuffle."""
    if fits_broadcast(table) or not fits_broadcast(rows):
        return table
    row_keys = rows.selectExpr(*keys).distinct()
    return materialize(table.join(broadcast(row_keys), keys, "left_semi"))


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, keys: list[str], keys_like: DataFrame
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the rows of each hot key, and replicate the matching table rows once per salt.

    Returns both sides and the salt columns to add to the join keys.
    """
    num_salts = salt_counts(keys_like, keys)
    if num_salts is None:
        return rows, table, []
    salted = rows.withColumn("_salt", assign_salt(rows, num_salts))
    return salted, table.withColumn("_salt", explode_salts(num_salts)), ["_salt"]


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
