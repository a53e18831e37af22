"""Compare operators with brute-force results on random data with hot keys, nulls and duplicates."""

from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    lead,
    row_number,
    sort_array,
    spark_partition_id,
)

from smelthouse.operators.as_of import lookup_as_of
from smelthouse.operators.components import connected_components
from smelthouse.operators.frames import union_all
from smelthouse.operators.item_pairs import Baskets
from smelthouse.operators.itemsets import frequent_sets
from smelthouse.operators.joins import lookup, not_in, semi_join, anti_join
from smelthouse.operators.near_texts import find_one_edit_pairs
from smelthouse.operators.quantiles import exact_percentile
from smelthouse.operators.salting import salt_counts
from smelthouse.operators.sequence import with_row_numbers, with_running_totals
from smelthouse.operators.validity import with_validity_end
from tests.support import assert_same_rows, create_df


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest output partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("keys", [["k"], ["k", "j"]])
def test_salted_lookup_matches_plain_join(shuffling_spark, how, keys):
    rng = Random(1)
    left_rows = [
        (rng.choice([None, 1, 1, 1, 3, n]), rng.choice("aab"), n) for n in range(200)
    ]
    right_rows = [
        (rng.choice([None, 2, 2, 3, n]), rng.choice("aab"), n) for n in range(80)
    ]
    left_df = create_df(
        shuffling_spark,
        [*left_rows, (2, "a", 0), (2, None, 0)],
        "k long, j string, l long",
    )
    right_df = create_df(
        shuffling_spark, [*right_rows, (1, "a", 0)], "k long, j string, r long"
    )
    if keys == ["k"]:
        right_df = right_df.drop("j")
    assert_same_rows(
        lookup(left_df, right_df, keys, how), left_df.join(right_df, keys, how)
    )


@pytest.mark.parametrize("longest", [0, 1, 31, 32])
def test_as_of_lookup_matches_brute_force(shuffling_spark, longest):
    rng = Random(9)
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(70)]
    version_counts = {"long": longest, "short": min(longest, 2), None: min(longest, 1)}
    versions = [
        (k, day, day.day)
        for k in version_counts
        for day in rng.sample(days[3:], version_counts[k])
    ]
    rows = [
        (k, day) for k in (*version_counts, "long", "unknown") for day in (None, *days)
    ]

    def get_value_as_of(key, day):
        candidates = [
            (s, v) for k, s, v in versions if key and day and k == key and s <= day
        ]
        return max(candidates)[1] if candidates else None

    versions_df = create_df(shuffling_spark, versions, "k string, start date, v long")
    result_df = lookup_as_of(
        create_df(shuffling_spark, rows, "k string, d date"),
        versions_df,
        "k",
        "d",
        "start",
    )
    assert_same_rows(result_df, [(*row, get_value_as_of(*row)) for row in rows])


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
@pytest.mark.parametrize("content, splits", [("id", 1), ("'the same'", 200)])
def test_joins_distribute_hot_key_across_partitions(
    shuffling_spark, hot_key, content, splits
):
    range_df = shuffling_spark.range(0, 4000, 1, splits)
    skewed_df = range_df.selectExpr(
        f"IF(id % 10 > 0, {hot_key}, id) AS k", f"{content} AS content"
    )
    unique_df = shuffling_spark.range(0, 4000).selectExpr("id AS k", "-id AS v")
    assert max_partition_share(skewed_df.join(unique_df, "k", "left")) > 0.9
    assert max_partition_share(lookup(skewed_df, unique_df, "k")) < 0.35
    assert max_partition_share(lookup(unique_df, skewed_df, "k")) < 0.35
    assert max_partition_share(semi_join(skewed_df, unique_df, "k")) < 0.35
    assert (
        max_partition_share(anti_join(skewed_df, unique_df.filter("k != 7"), "k"))
        < 0.35
    )


def test_salts_only_hot_keys_in_proportion_to_frequency(shuffling_spark):
    key_expr = (
        "CASE WHEN id < 2000 THEN 0 WHEN id < 3000 THEN NULL ELSE id div 10 END AS k"
    )
    df = shuffling_spark.range(4000).selectExpr(key_expr)
    salted_df = df.select("k", salt_counts(df, ["k"]).alias("salts")).filter(
        "salts > 1"
    )
    assert_same_rows(salted_df.distinct(), [(0, 32), (None, 16)])
    assert salt_counts(df.filter("k > 0"), ["k"]) is None


@pytest.mark.parametrize("known", [[1, 1, 2], [1, None], []])
def test_not_in_matches_sql_semantics(shuffling_spark, known):
    df = create_df(shuffling_spark, [(1,), (3,), (3,), (None,)], "k long")
    keys_df = create_df(shuffling_spark, [(key,) for key in known], "j long")
    query = "SELECT k FROM {rows} WHERE k NOT IN (SELECT j FROM {keys})"
    assert_same_rows(
        not_in(df, "k", keys_df), shuffling_spark.sql(query, rows=df, keys=keys_df)
    )


def test_row_numbers_are_consecutive_and_ordered_across_blocks(shuffling_spark):
    rng = Random(2)
    rows = [
        rng.choice([(5, "x"), (None, "x"), (n % 40, None), (n % 7, "é")])
        for n in range(900)
    ]
    df = create_df(shuffling_spark, rows, "a long, b string")
    window = Window.orderBy(asc_nulls_last("a"), asc_nulls_last("b"))
    expected_df = df.select(row_number().over(window) + 9, "*")
    assert_same_rows(with_row_numbers(df, ["a", "b"], "n", first=10), expected_df)


def test_running_totals_continue_across_blocks(shuffling_spark):
    amounts = [Random(n).randint(-50, 100) for n in range(300)]
    df = create_df(
        shuffling_spark,
        Random(3).sample(list(enumerate(amounts)), 300),
        "n long, v long",
    )
    expected = zip(range(300), amounts, accumulate(amounts), [sum(amounts)] * 300)
    assert_same_rows(with_running_totals(df, [asc("n")], ["v"]), expected)


def test_validity_end_matches_window_function_without_partition_skew(shuffling_spark):
    rng = Random(4)
    days = [None, date(2020, 1, 1), date(2020, 6, 1), date(2021, 1, 1)]
    rows = [
        (rng.choice([None, "b", *"a" * 20]), rng.choice(days), rng.choice([None, 1, 2]))
        for _ in range(3000)
    ]
    df = create_df(shuffling_spark, rows, "k string, start date, t long")
    window = Window.partitionBy("k").orderBy(
        asc_nulls_last("start"), asc_nulls_last("t")
    )
    result_df = with_validity_end(df, "k", "start", ["t"], "end")
    assert_same_rows(result_df, df.withColumn("end", lead("start").over(window) - 1))
    assert (
        max_partition_share(result_df.filter("end IS DISTINCT FROM DATE '1900-01-01'"))
        < 0.5
    )


@pytest.mark.parametrize("percent", [1, 50, 100])
def test_exact_percentile_matches_nearest_rank(shuffling_spark, percent):
    rng = Random(5)
    groups = {
        "one": [7],
        "two": [3, 9],
        "dense": [10**9 + rng.randrange(1000) for _ in range(500)],
        "wide": [-(2**63), 2**63 - 1, *(rng.randint(-9, 9) ** 9 for _ in range(200))],
    }
    df = create_df(
        shuffling_spark, [(k, v) for k in groups for v in groups[k]], "k string, v long"
    )
    expected = [
        (k, sorted(values)[-(-len(values) * percent // 100) - 1])
        for k, values in groups.items()
    ]
    assert_same_rows(exact_percentile(df, ["k"], "v", percent, "p"), expected)


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    nodes = Random(6).sample(range(-50, 10_000), 400)
    chain = nodes[:250]
    star = nodes[250:390]
    cycle = nodes[390:]
    edges = [*zip(chain, chain[1:]), *zip(cycle, cycle[1:] + cycle)]
    edges += [(max(star), n) for n in star]
    result_df = connected_components(
        create_df(session, edges + edges[:9], "a long, b long"), chunk_links=4
    )
    expected = [
        (n, min(component))
        for component in (chain, star, cycle)
        for n in component
        if n != min(component)
    ]
    assert_same_rows(result_df, expected)


def test_one_edit_pairs_match_brute_force(shuffling_spark):
    def is_one_edit_apart(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    rng = Random(7)
    texts = {"".join(rng.choices("aé𠮷", k=rng.randrange(7))) for _ in range(300)}
    texts |= {
        "ab" * 400,
        "ab" * 400 + "c",
        "b" + "ab" * 399,
        "ab" * 200 + "xb" + "ab" * 199,
    }
    rows = [(n % 3 == 0, text, n) for n, text in enumerate(sorted(texts))]
    expected = [
        (a[0], a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and is_one_edit_apart(a[1], b[1])
    ]
    result_df = find_one_edit_pairs(
        create_df(shuffling_spark, rows, "block boolean, text string, id long")
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("small_basket", [3, 100])
def test_frequent_itemsets_match_brute_force(spark, small_basket):
    rng = Random(8)
    baskets = [rng.sample("abcdefgh", rng.choice([1, 2, 3, 3, 5])) for _ in range(60)]
    baskets += ["abcdefghijklmnop", "ijklmno", "ijklm", "kmop", "nopa"]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    items_df = create_df(
        spark, [*rows, *rows[:20], (None, "a"), (0, None)], "basket long, item string"
    )
    support_counts = Counter(
        s for b in baskets for n in (2, 3, 4) for s in combinations(sorted(b), n)
    )
    result_df = union_all(
        frequent_sets(Baskets.of(items_df, small_basket), min_baskets=3, max_size=4)
    )
    expected = [(items, count) for items, count in support_counts.items() if count >= 3]
    assert_same_rows(result_df.select(sort_array("items"), "together"), expected)


def test_large_baskets_are_counted_without_enumerating_pairs(spark):
    large_baskets_df = spark.range(400_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    small_baskets_df = spark.range(200_000).selectExpr(
        "2 + id div 2 AS basket", "id AS item"
    )
    (pairs_df,) = frequent_sets(
        Baskets.of(large_baskets_df.union(small_baskets_df)), min_baskets=3, max_size=2
    )
    assert_same_rows(pairs_df.groupBy("together").count(), [(3, 100_000)])
