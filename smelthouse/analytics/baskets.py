"""Market basket analysis. Each order is treated as a set of distinct products."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, sort_array, try_divide

from smelthouse.operators.frames import union_all
from smelthouse.operators.item_pairs import Baskets, find_frequent_pairs
from smelthouse.operators.itemsets import frequent_sets


def find_product_pairs(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders.

    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    baskets = Baskets.of(sales.select("sls_ord_num", "sls_prd_key"))
    return find_frequent_pairs(baskets.contents(min_orders)).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "together AS pair_orders",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        f"double(together) * {baskets.count} / (double(baskets_a) * baskets_b) AS lift",
    )


def find_frequent_itemsets(
    sales: DataFrame,
    min_orders: int = 10,
    support_denominator: int = 10_000,
    max_size: int = 4,
) -> DataFrame:
    """Return frequent itemsets of two to ``max_size`` products as candidate bundles.

    An itemset must appear in at least ``min_orders`` orders and have a support of at least
    ``1 / support_denominator``.
    """
    baskets = Baskets.of(sales.select("sls_ord_num", "sls_prd_key"))
    min_support_count = max(min_orders, -(-baskets.count // support_denominator))
    return union_all(frequent_sets(baskets, min_support_count, max_size)).select(
        sort_array("items").alias("products"),
        size("items").alias("bundle_size"),
        col("together").alias("order_count"),
        try_divide("together", lit(baskets.count)).alias("support"),
    )
