"""Customer identity resolution and duplicate detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, isnotnull, least

from smelthouse.operators.components import connected_components
from smelthouse.operators.joins import lookup
from smelthouse.operators.near_texts import find_one_edit_pairs
from smelthouse.storage.scratch import materialize


def resolve_identities(records: DataFrame) -> DataFrame:
    """Group raw CRM customer IDs into connected components linked by shared customer numbers.

    ``group_id`` is the smallest ID in the component. Null and empty numbers create no edges.
    """
    records_with_id = records.filter(isnotnull("cst_id"))
    key_id_pairs = records_with_id.filter("cst_key != ''").select("cst_key", "cst_id")
    shared_keys = materialize(
        key_id_pairs.groupBy("cst_key")
        .agg(F.min("cst_id").alias("smallest"), F.max("cst_id").alias("largest"))
        .filter("smallest < largest")
        .drop("largest")
    )
    edges = lookup(key_id_pairs, shared_keys, "cst_key", "inner", hot_in="rows")
    non_root_nodes = connected_components(edges.select("cst_id", "smallest")).toDF(
        "cst_id", "group_id"
    )
    group_sizes = non_root_nodes.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    members = lookup(
        non_root_nodes, group_sizes, "group_id", "inner", hot_in="rows"
    ).unionByName(group_sizes.withColumn("cst_id", col("group_id")))
    return (
        records_with_id.select("cst_id")
        .distinct()
        .join(members, "cst_id", "left")
        .selectExpr(
            "cst_id",
            "coalesce(group_id, cst_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def find_duplicate_candidates(
    customers: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Find silver customer pairs with the same birth date and full names within edit distance 1.

    Names are blocked by birth date and deduplicated before matching, then expanded to customer
    pairs at the end. The cost of a widely shared placeholder birth date is therefore limited to
    the pairs it actually produces.
    """
    customer_names = customers.filter(
        "cst_firstname != '' AND cst_lastname != ''"
    ).selectExpr(
        "cst_id", "cst_key", "lower(concat(cst_firstname, ' ', cst_lastname)) AS text"
    )
    birth_dates = (
        demographics.selectExpr("cid AS cst_key", "bdate AS block").dropna().distinct()
    )
    with_birth_date = lookup(
        customer_names, birth_dates, "cst_key", "inner", hot_in="rows"
    )
    records = materialize(with_birth_date.select("block", "text", "cst_id"))
    name_aggs = [F.min("cst_id").alias("id"), count("*").alias("people")]
    distinct_names = materialize(records.groupBy("block", "text").agg(*name_aggs))
    exact_matches = distinct_names.filter("people > 1").selectExpr(
        "block", "text AS text_a", "text AS text_b"
    )
    pairs = name_pairs = materialize(
        find_one_edit_pairs(distinct_names.drop("people")).unionByName(exact_matches)
    )
    for side in ("a", "b"):
        ids_by_name = records.toDF("block", f"text_{side}", side)
        pairs = lookup(
            pairs, ids_by_name, ["block", f"text_{side}"], "inner", keys_like=name_pairs
        )
    return (
        pairs.filter("text_a != text_b OR a < b")
        .groupBy(
            least("a", "b").alias("cst_id_a"), greatest("a", "b").alias("cst_id_b")
        )
        .agg(
            F.min("block").alias("birth_date"),
            expr("min(IF(text_a = text_b, 0, 1)) AS distance"),
        )
    )
