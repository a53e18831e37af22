"""Product recommendations using cluster-based collaborative filtering.

Products are first clustered by shared buyers (the ``shelf`` column holds the cluster id). A
product's score is the customer's affinity for its cluster times its share of that cluster's
purchases. The ranking within a cluster is the same for every customer, so the exact top products
can be found without a customer-product cross join or a self-join of purchases.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    isnotnull,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from smelthouse.operators.joins import lookup
from smelthouse.operators.sequence import with_row_numbers
from smelthouse.storage.scratch import materialize

# Number of cluster reassignment passes.
_NUM_ITERATIONS = 2

# Smoothing prior: pseudo-purchases added per customer, following the overall purchase distribution.
TYPICAL_PURCHASES = 8

# Votes are fixed-point integers at this scale, so sums don't depend on the order of addition.
_FIXED_POINT_SCALE = 1_000_000

# A customer's purchases within a cluster are processed in blocks of this many rank positions.
BLOCK_PLACES = 1024


def recommend_products(
    sales: DataFrame, cutoff: date, places: int = 5, num_clusters: int = 32
) -> DataFrame:
    """Return the top ``places`` unpurchased products for each buyer before ``cutoff``."""
    purchases = materialize(
        sales.filter(col("sls_order_dt") < cutoff)
        .selectExpr("sls_cust_id AS customer_id", "sls_prd_key AS product_number")
        .dropna()
        .distinct()
    )
    return rank_recommendations(
        purchases, cluster_products(purchases, num_clusters), places
    )


def cluster_products(purchases: DataFrame, num_clusters: int) -> DataFrame:
    """Return each product's ``buyers`` count and cluster (``shelf``) from distinct ``purchases``.

    Each cluster is seeded with one best seller. Products not connected to any cluster through a
    shared buyer go into an additional fallback cluster.
    """
    products = materialize(
        purchases.groupBy("product_number").agg(F.count("*").alias("buyers"))
    )
    best_sellers = products.orderBy(desc("buyers"), "product_number").limit(
        num_clusters
    )
    seeds = best_sellers.agg(sort_array(collect_list("product_number")).alias("seeds"))
    assignments = seeds.select(posexplode("seeds").alias("shelf", "product_number"))
    for _ in range(_NUM_ITERATIONS):
        clustered = lookup(purchases, assignments, "product_number", hot_in="rows")
        assignments = materialize(
            _reassign_clusters(materialize(_count_cluster_votes(clustered, purchases)))
        )
    return products.join(assignments, "product_number", "left").fillna(
        num_clusters, ["shelf"]
    )


def _count_cluster_votes(clustered: DataFrame, purchases: DataFrame) -> DataFrame:
    """For each product and cluster, sum its buyers' other purchases there as weighted votes."""
    # Down-weight heavy buyers, whose purchases say little about any one pair of products.
    weight_sql = f"{_FIXED_POINT_SCALE} div greatest(sum(owned) OVER (PARTITION BY customer_id) - 1, 1)"
    affinities = materialize(
        clustered.groupBy("customer_id", col("shelf").alias("liked"))
        .agg(F.count("*").alias("owned"))
        .withColumn("voice", expr(weight_sql))
        .filter(isnotnull("liked"))
    )
    return (
        lookup(
            clustered,
            affinities,
            "customer_id",
            "inner",
            keys_like=purchases,
            hot_in="rows",
        )
        .groupBy("product_number", "liked")
        .agg(expr("sum((owned - int(shelf <=> liked)) * voice) AS votes"))
    )


def _reassign_clusters(votes: DataFrame) -> DataFrame:
    """Assign each product to the cluster whose votes most exceed expectation (Pearson residual)."""
    totals = dict(votes.groupBy("liked").sum("votes").collect())
    cluster_share = _lookup_cluster_value("liked", totals) / max(
        sum(totals.values()), 1
    )
    expected_votes = (
        F.sum("votes").over(Window.partitionBy("product_number")) * cluster_share
    )
    return (
        votes.withColumn("by_chance", expected_votes)
        .withColumn("surprise", expr("(votes - by_chance) / sqrt(by_chance + 1)"))
        .groupBy("product_number")
        .agg(max_by("liked", struct("surprise", "liked")).alias("shelf"))
    )


def _lookup_cluster_value(column: str, values: Mapping[int, int]) -> Column:
    """Map the cluster id in ``column`` to its integer in ``values``."""
    literals = (
        f"{values.get(cluster, 0)}L" for cluster in range(max(values, default=0) + 1)
    )
    return expr(f"array({', '.join(literals)})[{column}]")


def rank_recommendations(
    purchases: DataFrame, catalog: DataFrame, places: int
) -> DataFrame:
    """Rank each customer's top unpurchased products by score, buyer count, then product number."""
    with_sort_key = catalog.withColumn("fewer_buyers", -col("buyers"))
    ranked = with_row_numbers(
        with_sort_key, ["shelf", "fewer_buyers", "product_number"], "slot"
    )
    clusters = (
        ranked.groupBy("shelf")
        .agg(
            F.min("slot").alias("first_slot"),
            F.sum("buyers").alias("purchases"),
            F.min(struct("fewer_buyers", "product_number")).alias("leader"),
        )
        .orderBy("leader")
        .collect()
    )
    cluster_offset = _lookup_cluster_value(
        "shelf", {row.shelf: row.first_slot for row in clusters}
    )
    cluster_total = _lookup_cluster_value(
        "shelf", {row.shelf: row.purchases for row in clusters}
    )

    ranked = ranked.withColumn("place", col("slot") - cluster_offset)
    product_positions = ranked.select("product_number", "shelf", "place")
    purchased = lookup(
        purchases, product_positions, "product_number", "inner", hot_in="rows"
    )
    candidates = materialize(
        _find_candidate_positions(purchased, [row.shelf for row in clusters], places)
    )

    prior = TYPICAL_PURCHASES / max(sum(row.purchases for row in clusters), 1)
    score = col("buyers") * (col("owned") / cluster_total + prior)
    rank_window = Window.partitionBy("customer_id").orderBy(
        score.desc(), desc("buyers"), "product_number"
    )
    products_by_position = ranked.select("shelf", "place", "product_number", "buyers")
    return (
        lookup(
            candidates, products_by_position, ["shelf", "place"], "inner", hot_in="rows"
        )
        .select(
            "customer_id",
            row_number().over(rank_window).alias("position"),
            "product_number",
        )
        .filter(col("position") <= places)
    )


def _find_candidate_positions(
    purchased: DataFrame, ranked_clusters: list[int], places: int
) -> DataFrame:
    """Return each customer's candidate positions, with their purchase count in that cluster.

    Candidates are the first unpurchased positions in each cluster the customer has bought from.
    In other clusters the score depends only on buyer count, so the first few of them in
    ``ranked_clusters`` (ordered by their top seller) are sufficient.

    A cluster's first gaps are among the first gaps of each block with purchases, or at the start
    of the first block without any. Grouping by block means no task holds all of a customer's
    purchases.
    """

    def build_gaps_sql(used: str, start: str, count: int) -> str:
        search_range = f"sequence({start}, {start} + size({used}) + {count - 1})"
        return f"slice(array_except({search_range}, {used}), 1, {count})"

    block_size = max(BLOCK_PLACES, places)
    block_gaps = build_gaps_sql("collect_list(place)", f"block * {block_size}", places)
    empty_start = f"{build_gaps_sql('collect_list(block)', '0L', 1)}[0] * {block_size}"
    gaps = f"flatten(collect_list(gaps)) || sequence({empty_start}, {empty_start} + {places - 1})"
    first_gaps = f"slice(sort_array({gaps}), 1, {places})"
    other_clusters = (
        f"array_except(array({', '.join(map(str, ranked_clusters))}), touched.shelf)"
    )
    top_positions = f"struct(shelf, 0L AS owned, sequence(0L, {places - 1}L) AS open)"
    return (
        purchased.withColumn("block", expr(f"place div {block_size}"))
        .groupBy("customer_id", "shelf", "block")
        .agg(F.count("*").alias("owned"), expr(f"{block_gaps} AS gaps"))
        .withColumn(
            "gaps", expr(f"filter(gaps, place -> place div {block_size} = block)")
        )
        .groupBy("customer_id", "shelf")
        .agg(F.sum("owned").alias("owned"), expr(f"{first_gaps} AS open"))
        .groupBy("customer_id")
        .agg(collect_list(struct("shelf", "owned", "open")).alias("touched"))
        .selectExpr(
            "customer_id",
            f"inline(touched || transform(slice({other_clusters}, 1, {places}), shelf -> {top_positions}))",
        )
        .selectExpr("customer_id", "shelf", "owned", "explode(open) AS place")
    )
