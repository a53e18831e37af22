"""Exact top-k word counts per language, without shuffling the full vocabulary.

Nearly all distinct words are rare, yet counting them would need a shuffle that grows with the
corpus. Instead, a sample selects candidate words, and one pass over all texts counts candidates
individually and all other words in hash buckets. A bucket's count is an upper bound for each of its
words, so only buckets that could contain a top-k word are recounted word by word in a second pass.
The sample affects performance but never the result.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from smelthouse.operators.joins import lookup, semi_join
from smelthouse.storage.scratch import materialize

# Number of candidates and hash buckets per language, as multiples of k.
_GUESSES, _BINS = 4, 128

# Sentinel key for a bucket's non-candidate words. Words are never empty, so it cannot collide.
_OTHER_WORDS_KEY = ""


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. A single-character delimiter avoids regex matching."""
    for space in string.whitespace.replace(" ", ""):
        text = replace(text, lit(space), lit(" "))
    return array_remove(split(text, " "), "")


def find_top_words(
    texts: DataFrame, k: int, sample_fraction: float = 0.01
) -> DataFrame:
    """Return the total word count ``n_words`` and the ``k`` most frequent words per ``lang``.

    ``common`` lists their ``rank``, ``word`` and ``count`` by descending count, with ties broken by
    code point. Words are not normalized. Rows with a null language or no words are ignored, and
    duplicate rows are counted each time.
    """
    texts = texts.select("lang", "text").dropna()
    n_buckets = k * _BINS
    sampled = (
        _explode_words(texts.sample(sample_fraction, seed=0), n_buckets)
        .groupBy("lang", "word")
        .count()
    )
    candidates = _top_k_words(sampled, k * _GUESSES).select(
        _word_hash(), lit(True).alias("guessed")
    )
    candidates = materialize(candidates.distinct())
    words = lookup(_explode_words(texts, n_buckets), candidates, "code", hot_in="rows")
    word_key = (
        when(col("guessed"), col("word")).otherwise(_OTHER_WORDS_KEY).alias("word")
    )
    bucket_counts = materialize(words.groupBy("lang", "bin", word_key).count())

    counts = bucket_counts.filter(col("word") != _OTHER_WORDS_KEY)
    ambiguous_buckets = materialize(
        _find_ambiguous_bins(bucket_counts, _top_k_words(counts, k), k)
    )
    if not ambiguous_buckets.isEmpty():
        words = _explode_words(semi_join(texts, ambiguous_buckets, "lang"), n_buckets)
        recounted = semi_join(words, ambiguous_buckets, ["lang", "bin"]).groupBy(
            "lang", "bin", "word"
        )
        counts = counts.unionByName(recounted.count()).distinct()

    sorted_words = sort_array(collect_list(struct("rank", "word", "count"))).alias(
        "common"
    )
    totals = bucket_counts.groupBy("lang").agg(F.sum("count").alias("n_words"))
    return totals.join(
        _top_k_words(counts, k).groupBy("lang").agg(sorted_words), "lang"
    )


def _word_hash() -> Column:
    """Build a cheap join key. A word that collides with a candidate just gets its own count too."""
    return xxhash64("lang", "word").alias("code")


def _explode_words(texts: DataFrame, n_buckets: int) -> DataFrame:
    words = texts.select("lang", explode(split_words(col("text"))).alias("word"))
    return words.select("*", _word_hash()).withColumn(
        "bin", pmod("code", lit(n_buckets))
    )


def _top_k_words(counts: DataFrame, k: int) -> DataFrame:
    by_count_desc = Window.partitionBy("lang").orderBy(desc("count"), "word")
    ranked = counts.withColumn("rank", row_number().over(by_count_desc))
    return ranked.filter(col("rank") <= k)


def _find_ambiguous_bins(
    bucket_counts: DataFrame, top_candidates: DataFrame, k: int
) -> DataFrame:
    """Return the buckets whose non-candidate total is at least the k-th candidate's count.

    If a language has fewer than ``k`` candidates, every bucket with non-candidate words qualifies.
    """
    thresholds = top_candidates.filter(col("rank") == k).selectExpr(
        "lang", "count AS to_beat"
    )
    others = bucket_counts.filter(col("word") == _OTHER_WORDS_KEY).join(
        thresholds, "lang", "left"
    )
    return others.filter("count >= coalesce(to_beat, 0)").select("lang", "bin")
