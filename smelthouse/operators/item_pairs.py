"""Exact co-occurrence counts for item pairs, with support for very large baskets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    expr,
    lit,
    row_number,
    size,
    sort_array,
    when,
)

from smelthouse.functions.totals import sum_or_zero
from smelthouse.operators.joins import lookup, semi_join, anti_join
from smelthouse.operators.sizing import sum_by_key, estimate_task_count
from smelthouse.storage.scratch import materialize

# All pairs are enumerated for baskets up to this many rows. Larger ones are probed for candidates.
MAX_SMALL_BASKET_SIZE = 256

_PAIR_COLUMNS = ("item_a", "item_b")


@dataclass(frozen=True)
class BasketItems:
    """Each basket's distinct items, limited to those that could occur in ``min_baskets`` baskets.

    ``small`` has one row per basket with its sorted ``items``. ``large`` has one per basket and
    ``item``, with the basket's ``size``; it is None if no basket is large.
    """

    small: DataFrame
    large: DataFrame | None
    min_baskets: int

    def members(self, min_items: int = 1) -> DataFrame:
        """Return (basket, item) rows, skipping small baskets of fewer than ``min_items`` items."""
        small = self.small.filter(size("items") >= min_items)
        members = small.selectExpr("basket", "explode(items) AS item")
        return (
            members
            if self.large is None
            else members.unionByName(self.large.drop("size"))
        )


@dataclass(frozen=True)
class Baskets:
    """(``basket``, ``item``) rows, with the basket count and the size of each large basket."""

    rows: DataFrame
    count: int
    large: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, max_small_size: int = MAX_SMALL_BASKET_SIZE
    ) -> "Baskets":
        """Build from (basket, item) rows. Duplicates and rows with nulls don't add to support."""
        rows = rows.toDF("basket", "item").dropna()
        # One row per large basket, plus one with a null basket that aggregates all small ones.
        sizes = materialize(
            rows.groupBy("basket")
            .agg(F.count("*").alias("size"))
            .groupBy(when(col("size") > max_small_size, col("basket")).alias("basket"))
            .agg(F.max("size").alias("size"), F.count("*").alias("baskets"))
        )
        count, large_count = sizes.agg(
            sum_or_zero("baskets"), F.count("basket")
        ).first()
        return cls(rows, count, sizes.dropna().drop("baskets") if large_count else None)

    def contents(self, min_baskets: int) -> BasketItems:
        """Materialize each basket's items, pruning items with fewer than ``min_baskets`` rows."""
        frequent_items = (
            self.rows.groupBy("item").count().filter(col("count") >= min_baskets)
        )
        rows = semi_join(self.rows, materialize(frequent_items), "item")
        large_items = None
        if self.large is not None:
            joined = lookup(
                rows, self.large, "basket", "inner", keys_like=self.rows, hot_in="rows"
            )
            large_items = materialize(joined.distinct())
            rows = anti_join(rows, self.large, "basket")
        rows = rows.repartition(
            estimate_task_count(rows.sparkSession, self.rows.count()), "basket"
        )
        small = rows.groupBy("basket").agg(
            sort_array(collect_set("item")).alias("items")
        )
        return BasketItems(materialize(small), large_items, min_baskets)


def find_frequent_pairs(contents: BasketItems) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` whose ``together`` count meets minimum support.

    ``baskets_a`` and ``baskets_b`` count all baskets that contain the respective item.
    """
    small_pairs = _enumerate_pairs(contents.small)
    if contents.large is None:
        pair_counts = sum_by_key(small_pairs, _PAIR_COLUMNS, "together")
    else:
        candidates = _generate_candidate_pairs(
            small_pairs, contents.large, contents.min_baskets
        )
        matches = _match_pairs_in_large_baskets(candidates, contents.large)
        pair_counts = _merge_pair_counts(candidates, matches, keys_like=candidates)
    frequent_pairs = materialize(
        pair_counts.filter(col("together") >= contents.min_baskets)
    )
    return _with_item_counts(frequent_pairs, contents.members())


def _enumerate_pairs(small: DataFrame) -> DataFrame:
    exploded = small.selectExpr("items", "posexplode(items) AS (place, item_b)")
    pairs = exploded.selectExpr("explode(slice(items, 1, place)) AS item_a", "item_b")
    return pairs.withColumn("together", lit(1))


def _generate_candidate_pairs(
    small_pairs: DataFrame, large: DataFrame, min_baskets: int
) -> DataFrame:
    """Return the pairs that large baskets could make frequent, with their small-basket counts.

    A frequent pair that occurs in no small basket must occur in ``min_baskets`` large ones. The
    smallest of those is not among the ``min_baskets - 1`` largest baskets of either item (prefix
    filtering, Chaudhuri et al., 2006). Candidate generation can therefore skip each item's largest
    baskets, and a catch-all basket is only probed for pairs that were found elsewhere.
    """
    largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
    ranked = large.withColumn("place", row_number().over(largest_first))
    largest = ranked.filter(col("place") < min_baskets)
    prefix_rows = materialize(
        anti_join(large, largest, ["basket", "item"]).drop("size")
    )
    sides = [
        prefix_rows.withColumnRenamed("item", name) for name in ("item_a", "item_b")
    ]
    large_pairs = lookup(*sides, "basket", "inner").filter("item_a < item_b")
    pair_counts = materialize(
        _merge_pair_counts(small_pairs, large_pairs.withColumn("together", lit(0)))
    )
    return materialize(
        _with_item_counts(pair_counts, large)
        .fillna(0, ["baskets_a", "baskets_b"])
        .filter(expr("together + least(baskets_a, baskets_b)") >= min_baskets)
    )


def _match_pairs_in_large_baskets(candidates: DataFrame, large: DataFrame) -> DataFrame:
    """Probe the large baskets that contain each pair's rarer item for the other item."""
    probes = candidates.selectExpr(
        "item_a",
        "item_b",
        "IF(baskets_a <= baskets_b, item_a, item_b) AS rarer",
        "IF(baskets_a <= baskets_b, item_b, item_a) AS item",
    )
    joined = lookup(
        probes, large.selectExpr("item AS rarer", "basket"), "rarer", "inner"
    )
    return joined.join(large, ["basket", "item"], "left_semi").withColumn(
        "together", lit(1)
    )


def _merge_pair_counts(
    left: DataFrame, right: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    unioned = left.unionByName(right, allowMissingColumns=True)
    return sum_by_key(unioned, _PAIR_COLUMNS, "together", keys_like)


def _with_item_counts(pairs: DataFrame, members: DataFrame) -> DataFrame:
    enriched = pairs
    item_counts = materialize(members.groupBy("item").count())
    for side in ("a", "b"):
        counts = item_counts.toDF(f"item_{side}", f"baskets_{side}")
        enriched = lookup(
            enriched, counts, f"item_{side}", keys_like=pairs, hot_in="rows"
        )
    return enriched
