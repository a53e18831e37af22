"""Deduplicate records by keeping the latest one for each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def build_ranking_struct(columns: Sequence[str], newest_by: Sequence[str]) -> Column:
    """Pack ``columns`` into a struct that sorts the preferred record first.

    Records are ordered by the date or timestamp columns ``newest_by``, descending, and then by the
    other columns in their given order, ascending; nulls always come last. Each column can be read
    back from the struct under its own name.
    """
    fields = []
    for name in newest_by:
        age = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' - CAST(`{name}` AS TIMESTAMP_NTZ)"
        fields += [
            f"`{name}` IS NULL AS `{name}_missing`",
            f"{age} AS `{name}_age`",
            f"`{name}`",
        ]
    for name in columns:
        if name not in newest_by:
            fields += [f"`{name}` IS NULL AS `{name}_missing`", f"`{name}`"]
    return expr(f"struct({', '.join(fields)})")


def latest_per_key(
    records: DataFrame,
    keys: Sequence[str],
    newest_by: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    """Return the latest record for each key, as ranked by :func:`build_ranking_struct`.

    This uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row
    per task before the shuffle, and it also works on streams. ``extra_aggs`` are additional
    aggregates over all records of the key.
    """
    value_cols = [name for name in records.columns if name not in keys]
    latest = records.groupBy(*keys).agg(
        F.min(build_ranking_struct(value_cols, newest_by)).alias("_winner"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
    unpacked = [
        f"`{name}`" if name in keys else f"_winner.`{name}`" for name in records.columns
    ]
    return latest.selectExpr(*unpacked, *extra_aggs)
