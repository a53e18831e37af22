"""Mix sources according to target weights, with a cap on the epochs per source.

Targets come from capped water-filling: each source is allocated words in proportion to its weight,
sources over the epoch limit are clamped, and the excess is redistributed until none exceeds it.

A source with 1.4 epochs contributes every document once, plus a second copy of the documents that
make up the first 40% of its words in a seeded order. The cutoff is computed from histograms, so
neither the texts nor the rows of a large source are ever sorted or shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from smelthouse.llm.documents import WORD_PATTERN, doc_id, pack_row, sanitized_text
from smelthouse.operators.joins import lookup
from smelthouse.operators.sequence import with_row_numbers
from smelthouse.storage.scratch import materialize, materialize_result

# Number of digits in a document's sampling key, and bits per digit.
_DIGITS, _DIGIT_BITS = 3, 10


@dataclass(frozen=True)
class Recipe:
    """Configuration for a training data mix.

    ``weights`` maps source names to weights; omitted sources get 0. A sequence is instead assigned
    round-robin to the sources, sorted by code point with null last. The mix contains ``volume``
    times the total word count, capped at ``max_epochs`` passes over each weighted source.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its amounts may be negative"
            )


def mix(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Replicate each row by its copy count from :func:`allocate_copies`, keeping all columns."""
    rows = _with_copies(docs, recipe, pack_row(docs))
    return rows.select("row", explode(array_repeat(lit(0), "copies"))).select("row.*")


def allocate_copies(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    Sizes and targets are word counts. Documents are never split, so a source can miss its target by
    up to half a document. The result is deterministic for the same rows and seed.

    Null text has size 0, null is treated as a regular source, and sources with no words are not
    sampled. Duplicate rows and rows with a null id all count; identical rows get the same number of
    copies. Other columns are ignored, and empty input returns an empty result.
    """
    rows = _with_copies(docs, recipe, doc_id(), col("source"), _word_count())
    return rows.select("doc_id", "source", "size", "source_size", "target", "copies")


def _word_count() -> Column:
    return (
        regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    )


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("name")).alias("key")


def _sampling_key(seed: int) -> Column:
    doc_hash = xxhash64(lit(seed), doc_id(), col("text").cast("string"))
    return shiftrightunsigned(doc_hash, 64 - _DIGITS * _DIGIT_BITS).alias("draw")


def _with_copies(docs: DataFrame, recipe: Recipe, *columns: Column) -> DataFrame:
    plan = materialize_result(
        docs.sparkSession, lambda: _build_sampling_plan(docs, recipe)
    )
    rows = docs.select(*columns, _source_key(), _sampling_key(recipe.seed))
    copies = col("epochs") + (col("draw") < col("cutoff")).cast("int")
    joined = lookup(
        rows, plan, "key", keys_like=docs.select(_source_key()), hot_in="rows"
    )
    return joined.withColumn("copies", copies)


def _build_sampling_plan(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute each source's size, target, full ``epochs`` and ``cutoff`` for the partial epoch."""
    doc_sizes = materialize(
        docs.select(_source_key(), _sampling_key(recipe.seed), _word_count())
    )
    sources = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    targets = _allocate_targets(_with_weights(sources, recipe.weights), recipe)
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    plan = targets.withColumn("epochs", epochs).selectExpr(
        *("key", "source_size", "target", "epochs"),
        "target - epochs * source_size AS missing",
        "0L AS cutoff",
    )
    for digits_left in reversed(range(_DIGITS)):
        plan = _refine_cutoff(doc_sizes, materialize(plan), digits_left)
    return plan.drop("missing")


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    named = sources.withColumn("name", col("key.name"))
    if isinstance(weights, Mapping):
        cases = [
            when(col("name").eqNullSafe(name), float(w)) for name, w in weights.items()
        ]
        return materialize(named.withColumn("weight", coalesce(*cases, lit(0.0))))
    weight_expr = lit([float(weight) for weight in weights])[
        col("place") % len(weights)
    ]
    return with_row_numbers(named, ["name"], "place", first=0).withColumn(
        "weight", weight_expr
    )


def _allocate_targets(sources: DataFrame, recipe: Recipe) -> DataFrame:
    """Add ``target``, raising the level (words per unit weight) until no new source is clamped."""
    cap = col("source_size") * float(recipe.max_epochs)
    weight = col("weight")
    level, n_clamped = 0.0, None
    while True:
        is_clamped = (weight > 0) & (cap <= weight * level)
        totals = sources.agg(
            count_if(is_clamped).alias("clamped"),
            (F.sum("source_size") * float(recipe.volume)).alias("wanted"),
            F.sum(when(is_clamped, cap).otherwise(0.0)).alias("settled"),
            F.sum(when(~is_clamped, weight)).alias("open_weight"),
        ).first()
        if totals.clamped == n_clamped or not totals.open_weight:
            return sources.withColumn("target", least(cap, weight * level))
        n_clamped = totals.clamped
        level = max(level, (totals.wanted - totals.settled) / totals.open_weight)


def _refine_cutoff(
    doc_sizes: DataFrame, plan: DataFrame, digits_left: int
) -> DataFrame:
    """Extend each source's cutoff by one digit, using a word count histogram over that digit.

    Buckets are included while their cumulative word count fits within ``missing``. At the last
    digit, one more bucket is included if half of its words fit.
    """
    prefix = shiftright("draw", digits_left * _DIGIT_BITS)
    pending_sources = plan.filter("missing > 0").select("key", "cutoff", "missing")
    histogram = (
        lookup(doc_sizes, pending_sources, "key", "inner", hot_in="rows")
        .filter(shiftright(prefix, _DIGIT_BITS) == col("cutoff"))
        .groupBy("key", "missing", prefix.alias("value"))
        .agg(F.sum("size").alias("words"))
    )
    running_total = F.sum("words").over(Window.partitionBy("key").orderBy("value"))
    tolerance = lit(0) if digits_left else col("words") / 2
    within_budget = col("running") - tolerance <= col("missing")
    stop_bucket = coalesce(
        F.min(when(~within_budget, col("value"))), F.max("value") + 1
    )
    included_words = F.sum(when(within_budget, col("words")))
    cutoffs = histogram.withColumn("running", running_total).groupBy("key")
    cutoffs = cutoffs.agg(stop_bucket.alias("stop"), included_words.alias("passed"))
    updates = {
        "cutoff": coalesce("stop", shiftleft("cutoff", _DIGIT_BITS)),
        "missing": col("missing") - coalesce("passed", lit(0)),
    }
    return plan.join(cutoffs, "key", "left").withColumns(updates).drop("stop", "passed")
