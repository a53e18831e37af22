"""Exact frequent itemset mining that handles very large baskets.

MLlib's FPGrowth needs each basket in one array and has no maximum itemset size, so a few orders
with the same hundred products would keep it from ever finishing.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from smelthouse.operators.item_pairs import Baskets, find_frequent_pairs
from smelthouse.operators.joins import lookup, semi_join
from smelthouse.storage.scratch import materialize

_ITEMSET_PREFIX_EXPR = "slice(items, 1, size(items) - 1)"


def frequent_sets(
    baskets: Baskets, min_baskets: int, max_size: int
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of each size from 2 to ``max_size``.

    Each result has the columns ``items`` and ``together``, the support count. Itemsets grow one
    item at a time, from least to most frequent, so that the search starts from the fewest baskets.
    Baskets are only probed for candidates generated from smaller frequent itemsets; their subsets
    are never enumerated.
    """
    contents = baskets.contents(min_baskets)
    pairs = find_frequent_pairs(contents).selectExpr(
        "IF(baskets_a <= baskets_b, array(item_a, item_b), array(item_b, item_a)) AS items",
        "together",
    )
    itemsets = materialize(pairs)
    yield itemsets
    if max_size == 2:
        return
    successors = itemsets.selectExpr("items[0] AS last", "items[1] AS item")
    paired_items = itemsets.selectExpr("explode(items) AS item")
    members = materialize(
        semi_join(contents.members(min_items=3), paired_items, "item")
    )
    singletons = members.selectExpr("basket", "array(item) AS items")
    occurrences = _extend_occurrences(singletons, _split_last_item(itemsets), members)
    for _ in range(2, max_size):
        occurrences = _extend_occurrences(
            occurrences, _generate_candidates(itemsets, successors), members
        )
        support_counts = occurrences.groupBy("items").agg(count("*").alias("together"))
        itemsets = materialize(support_counts.filter(col("together") >= min_baskets))
        yield itemsets


def _split_last_item(itemsets: DataFrame) -> DataFrame:
    return itemsets.selectExpr(
        f"{_ITEMSET_PREFIX_EXPR} AS items", "element_at(items, -1) AS item"
    )


def _generate_candidates(itemsets: DataFrame, successors: DataFrame) -> DataFrame:
    """Pair each frequent itemset with the items that could extend it, as in Apriori.

    An item qualifies if it forms a frequent pair with the itemset's last item, and substituting it
    for that last item gives another frequent itemset.
    """
    parents = itemsets.selectExpr(
        "items", f"{_ITEMSET_PREFIX_EXPR} AS stem", "element_at(items, -1) AS last"
    )
    siblings = _split_last_item(itemsets).withColumnRenamed("items", "stem")
    candidates = semi_join(
        lookup(parents, successors, "last", "inner"), siblings, ["stem", "item"]
    )
    return materialize(candidates.select("items", "item"))


def _extend_occurrences(
    occurrences: DataFrame, candidates: DataFrame, members: DataFrame
) -> DataFrame:
    """Extend each occurrence of ``items`` with every candidate ``item`` in the same basket."""
    probes = lookup(occurrences, candidates, "items", "inner")
    # Each (basket, item) occurs at most once per candidate, so this join key is never hot.
    matches = probes.join(members, ["basket", "item"], "left_semi")
    return materialize(
        matches.selectExpr("basket", "array_append(items, item) AS items")
    )
