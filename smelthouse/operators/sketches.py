"""Approximate aggregations using fixed-size sketches, to avoid shuffling every distinct value."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    pmod,
    unix_date,
    when,
    xxhash64,
)

# 2**14 HyperLogLog registers: 8 KB per sketch and a standard error of 0.8 percent.
_REGISTER_BITS = 14


def build_distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a mergeable HLL sketch."""
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _REGISTER_BITS
    )


def with_rolling_distinct_count(
    daily_df: DataFrame,
    date_col: str,
    sketch_col: str,
    window_days: int,
    output_col: str,
) -> DataFrame:
    """Add an approximate distinct count over the ``window_days`` days ending on each row's date.

    ``daily_df`` must have one row and sketch per day. Dates are bucketed into blocks of
    ``window_days`` calendar days, so a trailing window is a prefix of one block plus a suffix of
    the previous one. Both are cumulative unions, so each sketch is merged twice rather than once
    per window that contains it.
    """
    epoch_day = unix_date(date_col)
    bucketed_df = daily_df.withColumn(
        "_is_own", explode(array(lit(True), lit(False)))
    ).withColumns(
        {
            "_block": floor(epoch_day / window_days)
            + when(col("_is_own"), 0).otherwise(1),
            "_offset": pmod(epoch_day, lit(window_days)),
        }
    )
    block_window = Window.partitionBy("_block")
    prefix_window = block_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = block_window.orderBy(desc("_offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    prefix_sketch = hll_union_agg(when(col("_is_own"), col(sketch_col))).over(
        prefix_window
    )
    previous_block_sketch = when(~col("_is_own"), col(sketch_col))
    rolling_sketch = when(
        count(previous_block_sketch).over(suffix_window) > 0,
        hll_union(
            prefix_sketch,
            hll_union_agg(previous_block_sketch).over(suffix_window),
            True,
        ),
    ).otherwise(prefix_sketch)
    return (
        bucketed_df.withColumn(output_col, hll_sketch_estimate(rolling_sketch))
        .filter("_is_own")
        .drop("_is_own", "_block", "_offset")
    )


def frequent_value_candidates(df: DataFrame, column: str, min_support: float) -> list:
    """Return up to 2 / ``min_support`` candidate frequent values.

    Includes every value that occurs in at least that fraction of the rows. False positives are
    possible.
    """
    return df.stat.freqItems([column], support=min_support / 2).first()[0]
