"""Lightweight profiling of raw data, using sketches to avoid shuffling all distinct values."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from smelthouse.concurrency import run_concurrently
from smelthouse.operators.frames import with_labels, union_all
from smelthouse.operators.sketches import (
    build_distinct_sketch,
    frequent_value_candidates,
)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact null counts and ranges and approximate cardinalities in one scan per table."""

    def profile_column(column: str) -> Column:
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(column)).alias("null_count"),
            F.min(column).cast("string").alias("min_value"),
            F.max(column).cast("string").alias("max_value"),
            hll_sketch_estimate(build_distinct_sketch(column)).alias(
                "distinct_estimate"
            ),
        )

    def profile_table(df: DataFrame) -> DataFrame:
        profiles = array(*map(profile_column, df.columns)).alias("profiles")
        return df.agg(profiles).select(inline("profiles"))

    return union_all(
        with_labels(profile_table(tables[name]), table_name=name) for name in tables
    )


def find_hot_sales_keys(sales_df: DataFrame) -> DataFrame:
    """Find hot customer and product keys in the order lines."""

    def find_hot_keys(column: str) -> DataFrame:
        return with_labels(find_heavy_hitters(sales_df, column), column_name=column)

    tasks = [
        partial(find_hot_keys, column) for column in ("sls_cust_id", "sls_prd_key")
    ]
    return union_all(run_concurrently(sales_df.sparkSession, tasks))


def find_heavy_hitters(df: DataFrame, column: str, min_percent: int = 1) -> DataFrame:
    """Find values that make up at least ``min_percent`` percent of a column's non-null values.

    The first scan finds a few hundred candidates with a frequent-items sketch. The second counts
    only those candidates, so the returned counts are exact.
    """
    values_df = df.select(column).dropna()
    candidates = frequent_value_candidates(values_df, column, min_percent / 100)
    candidate_key = when(col(column).isin(candidates), col(column).cast("string"))
    counts_df = values_df.groupBy(candidate_key.alias("key_value")).agg(
        count("*").alias("row_estimate")
    )
    return (
        counts_df.agg(
            collect_list(struct("key_value", "row_estimate")).alias("candidates"),
            F.sum("row_estimate").alias("total_rows"),
        )
        .select(inline("candidates"), "total_rows")
        .filter(isnotnull("key_value"))
        .filter(col("row_estimate") * 100 >= col("total_rows") * min_percent)
    )
