"""Profile daily sales deliveries to size merges and detect replayed feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, isnotnull, to_date, when

from smelthouse.incremental.sales import LINE_KEY
from smelthouse.operators.frames import with_labels, union_all
from smelthouse.operators.joins import semi_join
from smelthouse.schemas import LOAD_DATE
from smelthouse.storage.scratch import materialize


def profile_daily_loads(extract: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count each load day's rows in four categories that sum to its ``row_count``.

    The categories are rows with a null key, new order lines, corrections with previously unseen
    values, and duplicates of a row in the full ``extract`` or in any delivery so far.
    """
    keyed_df = deliveries.dropna(subset=LINE_KEY)
    history_df = semi_join(extract, keyed_df, LINE_KEY).unionByName(
        keyed_df, allowMissingColumns=True
    )
    versions_df = materialize(_first_seen(history_df, extract.columns))
    dfs_by_kind = {
        "delivered": deliveries,
        "keyed": keyed_df,
        "variants": versions_df,
        "lines": _first_seen(versions_df, LINE_KEY),
    }
    labeled_df = union_all(
        with_labels(df.select(LOAD_DATE), kind=kind) for kind, df in dfs_by_kind.items()
    )
    return (
        labeled_df.dropna()
        .groupBy(to_date(LOAD_DATE).alias("load_day"))
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in dfs_by_kind))
        .selectExpr(
            "load_day",
            "delivered AS row_count",
            "delivered - keyed AS keyless_rows",
            "lines AS new_lines",
            "variants - lines AS corrections",
            "keyed - variants AS resent_rows",
        )
    )


def _first_seen(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the earliest load date per ``columns`` group, or null for groups in the extract."""
    first_load_date = when(bool_and(isnotnull(LOAD_DATE)), F.min(LOAD_DATE))
    return df.groupBy(*columns).agg(first_load_date.alias(LOAD_DATE))
