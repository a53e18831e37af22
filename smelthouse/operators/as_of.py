"""As-of join: look up the version of a key that was in effect on a given date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from smelthouse.operators.joins import lookup
from smelthouse.storage.scratch import materialize


def lookup_as_of(
    df: DataFrame, versions: DataFrame, key: str, date_col: str, start_col: str
) -> DataFrame:
    """Join each row to its key's version with the latest ``start_col`` on or before ``date_col``.

    The added columns are null if no version matches. ``versions`` must have one row per key and
    non-null start date, so the number of calendar days bounds the size of a key's timeline.

    A range join would compare each row with every version of its key. Instead, each row joins to
    one sorted timeline and binary searches it, so a hot key with a long history adds little cost.
    """
    value_cols = [name for name in versions.columns if name not in (key, start_col)]
    timeline = sort_array(collect_list(struct(start_col, *value_cols)))
    timelines = materialize(
        versions.groupBy(key).agg(
            timeline.alias("_timeline"), timeline[start_col].alias("_starts")
        )
    )
    max_versions = timelines.agg(F.max(size("_starts"))).first()[0] or 0

    joined = lookup(df, timelines, key, hot_in="rows").withColumn("_place", lit(-1))
    for bit in reversed(range(max_versions.bit_length())):
        probe = col("_place") + 2**bit
        has_started = get("_starts", probe) <= col(date_col)
        joined = joined.withColumn(
            "_place", when(has_started, probe).otherwise(col("_place"))
        )
    version = get("_timeline", "_place")
    return joined.select(
        *df.columns, *(version[name].alias(name) for name in value_cols)
    )
