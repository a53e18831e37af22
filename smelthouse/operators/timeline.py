"""Daily running balances computed from dated deltas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, date_from_unix_date, unix_date

from smelthouse.operators.sequence import with_running_totals
from smelthouse.storage.scratch import materialize


def daily_balances(deltas_df: DataFrame, date_col: str) -> DataFrame:
    """Return running totals for every calendar day from the first delta to the last.

    All columns of ``deltas_df`` other than ``date_col`` must be non-null integers.
    """
    measures = [name for name in deltas_df.columns if name != date_col]
    daily_net_df = materialize(
        deltas_df.groupBy(date_col).agg(*(F.sum(name).alias(name) for name in measures))
    )
    first_day, last_day = daily_net_df.agg(
        unix_date(F.min(date_col)), unix_date(F.max(date_col))
    ).first()
    if first_day is None:
        return daily_net_df
    epoch_days_df = deltas_df.sparkSession.range(first_day, last_day + 1)
    date_spine_df = epoch_days_df.select(
        date_from_unix_date(col("id").cast("int")).alias(date_col)
    )
    gap_filled_df = date_spine_df.join(daily_net_df, date_col, "left").fillna(
        0, measures
    )
    return with_running_totals(gap_filled_df, [asc(date_col)], measures).select(
        date_col, *(col(f"running_{name}").alias(name) for name in measures)
    )
