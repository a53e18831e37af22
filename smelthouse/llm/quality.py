"""Quality rules that compare a document's character and word distributions with its language's.

Each language has a reference with two histograms: one over a few character classes, and one over
its most common words plus a bin for all other words. A document's histograms are compared with
these using the base-2 Jensen-Shannon distance, which is 0 for identical distributions and 1 for
disjoint ones. Short texts are subject to sampling noise, so they are not scored below a minimum
length and get a length-dependent tolerance above it.

All logic uses Spark SQL expressions. Only per-language counts are shuffled, never the texts.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    median,
    octet_length,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from smelthouse.llm.common_words import find_top_words, split_words
from smelthouse.llm.documents import doc_id, sanitized_text
from smelthouse.operators.frames import prevent_inlining
from smelthouse.operators.joins import lookup
from smelthouse.storage.scratch import materialize_result

# Character classes: whitespace and lowercase or caseless letters, uppercase letters, digits, and
# prose punctuation. All remaining characters form one additional class.
CHARACTER_CLASSES = (
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}\p{Z}]+",
    r"[\p{Lu}\p{Lt}]+",
    r"\p{N}+",
    r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，]+""",
)

_NON_SYMBOL_PATTERN = r"[^#*$%&|<>]+"
_REPEAT_WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated five-word windows.

    The character check requires ``min_judged_chars`` and the word check ``min_judged_words``. Both
    apply only if the language reference has at least ``min_reference_words``. A histogram of ``n``
    items fails if its squared distance exceeds the squared maximum by more than ``bins / n``, which
    is several times the expected sampling noise.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.22
    max_word_distance: float = 0.3
    min_judged_chars: int = 100
    min_judged_words: int = 50
    min_reference_words: int = 1000


def build_language_references(docs: DataFrame, common_words: int = 24) -> DataFrame:
    """Build one reference per ``lang`` from all words and characters in ``docs``.

    ``class_shares`` holds the median per-document proportion of each character class, so it is
    robust to outliers. ``word_counts`` holds the case-sensitive counts of the ``common_words``, by
    descending frequency with ties broken by code point, followed by the count of all other words.
    Documents without a language or text do not contribute.
    """
    texts = docs.select(
        col("lang").cast("string").alias("lang"), sanitized_text()
    ).dropna()

    def build_references() -> DataFrame:
        other_word_count = col("n_words") - _array_sum(col("common.count")).cast(
            "bigint"
        )
        word_stats = find_top_words(texts, common_words).select(
            "lang",
            col("n_words").alias("reference_words"),
            col("common.word").alias("common_words"),
            array_append("common.count", other_word_count).alias("word_counts"),
        )
        return word_stats.join(_median_class_shares(texts), "lang")

    return materialize_result(docs.sparkSession, build_references)


def evaluate_quality(
    docs: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Score each row against its language's reference from :func:`build_language_references`.

    The result has ``doc_id``; ``n_words``; ``word_chars``, the code points in those words;
    ``n_symbols``, the count of ``#*$%&|<>``; ``n_dup_lines``, non-blank lines that duplicate an
    earlier one; ``n_repeat_words``, words in five-word windows that occur more than once;
    ``base_failed``; the overall pass flag ``kept``; and ``char_distance`` and ``word_distance``,
    each null if its check is skipped.

    A null text has no words and fails the base rules. If the language is null or has no reference,
    only the base rules apply. Duplicate rows and rows with a null id each produce an output row.
    Other columns are ignored, and empty input returns an empty result.
    """
    text, words = col("text"), col("words")
    texts = docs.select(
        doc_id(), col("lang").cast("string").alias("lang"), sanitized_text()
    )
    valid_references = references.filter(
        col("reference_words") >= rules.min_reference_words
    )
    enriched_df = (
        lookup(texts, valid_references, "lang", hot_in="rows")
        .withColumns(
            {"words": split_words(text), "rest": _strip_a_to_z_and_whitespace(text)}
        )
        .withColumn("hashes", _window_hashes(words))
        .withColumn("word_chars", length(concat_ws("", words)).cast("bigint"))
    )

    word_chars = col("word_chars")
    char_distance = js_distance(
        _class_counts(length(text), col("rest")), col("class_shares")
    )
    doc_word_counts = _word_counts(words, col("common_words"))
    word_distance = js_distance(doc_word_counts, col("word_counts"))
    metrics = {
        "n_words": F.size(words).cast("bigint"),
        "word_chars": word_chars,
        "n_symbols": length(regexp_replace("rest", _NON_SYMBOL_PATTERN, "")).cast(
            "bigint"
        ),
        "n_dup_lines": _count_duplicate_lines(text).cast("bigint"),
        "n_repeat_words": _words_in_repeated_windows(words, col("hashes")).cast(
            "bigint"
        ),
        "char_distance": when(word_chars >= rules.min_judged_chars, char_distance),
        "word_distance": when(F.size(words) >= rules.min_judged_words, word_distance),
        "word_bins": F.size("word_counts"),
    }
    # The inline generator prevents Spark from recomputing a metric in each filter that uses it.
    metrics_df = enriched_df.withColumns(metrics).select(
        "doc_id", inline(array(struct(*metrics)))
    )

    n_words = col("n_words")
    char_bins = lit(len(CHARACTER_CLASSES) + 1)
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_char_outlier = _exceeds_max_distance(
        "char_distance", rules.max_char_distance, char_bins, col("word_chars")
    )
    is_word_outlier = _exceeds_max_distance(
        "word_distance", rules.max_word_distance, col("word_bins"), n_words
    )
    return metrics_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~(base_failed | is_char_outlier | is_word_outlier)).alias("kept"),
        *("char_distance", "word_distance"),
    )


def js_distance(counts: Column, other_counts: Column) -> Column:
    """Return the Jensen-Shannon distance of two histograms; null if either is null or all zero."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    probs = _let(counts, _normalize_counts)
    other_probs = _let(other_counts, _normalize_counts)
    return sqrt(
        F.abs(
            _array_sum(
                zip_with(probs, other_probs, lambda p, q: kl_term(p, q) + kl_term(q, p))
            )
            / 2
        )
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` references it for every element of an array."""
    return transform(array(value), body)[0]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalize_counts(counts: Column) -> Column:
    return _let(
        _array_sum(counts),
        lambda total: transform(counts, lambda n: try_divide(n, total)),
    )


def _exceeds_max_distance(
    distance_col: str, max_distance: float, n_bins: Column, n_items: Column
) -> Column:
    return coalesce(
        col(distance_col) ** 2 > max_distance**2 + try_divide(n_bins, n_items),
        lit(False),
    )


def _strip_a_to_z_and_whitespace(text: Column) -> Column:
    """Remove a-z and ASCII whitespace in one cheap pass, so later regexes have less to scan."""
    return regexp_replace(text, f"[{string.ascii_lowercase}{string.whitespace}]+", "")


def _class_counts(
    size: Column, remaining_text: Column, classes: tuple[str, ...] = CHARACTER_CLASSES
) -> Column:
    """Count characters per class by stripping each class in turn.

    Of the ``size`` characters, those absent from ``remaining_text`` count toward the first class.
    """
    if not classes:
        return array(size)

    def build_counts(stripped: Column) -> Column:
        remaining_counts = _class_counts(length(stripped), stripped, classes[1:])
        return concat(array(size - length(stripped)), remaining_counts)

    return _let(regexp_replace(remaining_text, classes[0], ""), build_counts)


def _median_class_shares(texts: DataFrame) -> DataFrame:
    """Compute the median proportion of each character class per language.

    Proportions are rounded to bound the number of distinct values the exact median must track.
    """
    counts = _class_counts(length("text"), _strip_a_to_z_and_whitespace(col("text")))
    shares_df = texts.select(
        "lang", prevent_inlining(_let(counts, _normalize_counts)).alias("shares")
    )
    medians = (
        median(F.round(col("shares")[i], 4)) for i in range(len(CHARACTER_CLASSES) + 1)
    )
    return shares_df.groupBy("lang").agg(array(*medians).alias("class_shares"))


def _word_counts(words: Column, common_words: Column) -> Column:
    """Return the count of each common word, followed by the count of all other words.

    A single substring search filters out most words. The remaining candidates are concatenated
    into a short string and counted there.
    """

    def concat_candidates(common_text: Column) -> Column:
        return concat_ws("\n ", lit(""), F.filter(words, common_text.contains), lit(""))

    def build_counts(candidate_text: Column) -> Column:
        def count_occurrences(word: Column) -> Column:
            stripped = replace(candidate_text, concat(lit(" "), word, lit("\n")))
            return (octet_length(candidate_text) - octet_length(stripped)) / (
                octet_length(word) + 2
            )

        common_counts = transform(common_words, count_occurrences)
        return _let(
            common_counts,
            lambda counts: array_append(counts, F.size(words) - _array_sum(counts)),
        )

    return _let(_let(concat_ws("", common_words), concat_candidates), build_counts)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")) != ""
    )
    return _let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(array_distinct(lines))
    )


def _window_hashes(words: Column) -> Column:
    """Hash the first four words of each window by combining two bigram hashes."""
    n_windows = greatest(F.size(words) - (_REPEAT_WINDOW_WORDS - 1), lit(0))

    def combine_bigrams(bigram_hashes: Column) -> Column:
        first = F.slice(bigram_hashes, 1, n_windows)
        second = F.slice(bigram_hashes, 3, n_windows)
        return zip_with(first, second, lambda a, b: shiftleft(a, 1).bitwiseXOR(b))

    next_words = F.slice(words, 2, F.size(words))
    return _let(
        zip_with(words, next_words, lambda a, b: xxhash64(a, b)), combine_bigrams
    )


def _words_in_repeated_windows(words: Column, hashes: Column) -> Column:
    """Count the words covered by repeated windows, comparing text only where hashes match."""

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        text = concat_ws(
            " ", *(words[start + offset] for offset in range(_REPEAT_WINDOW_WORDS))
        )
        # Put the hash first so the windows are already nearly sorted.
        return struct(shiftright(packed, 32), text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(_REPEAT_WINDOW_WORDS))

        return _array_sum(transform(starts, count_new_words))

    packed = transform(
        hashes, lambda window_hash, start: shiftleft(window_hash, 32) + start
    )
    candidates = _filter_duplicate_entries(packed, lambda entry: shiftright(entry, 32))
    duplicates = _filter_duplicate_entries(
        transform(candidates, unpack_window), lambda entry: entry.text
    )
    all_distinct = F.size(array_distinct(hashes)) == F.size(hashes)
    return when(all_distinct, 0).otherwise(
        _let(sort_array(duplicates.start), count_covered_words)
    )


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the entries whose key occurs more than once. Entries must sort by their key first."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_key, next_key = (key(get(sorted_entries, j)) for j in (i - 1, i + 1))
            return (key(entry) == prev_key) | (key(entry) == next_key)

        return F.filter(sorted_entries, is_duplicate)

    return _let(sort_array(entries), keep_duplicates)
