"""Find strings at edit distance 1 without comparing all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein

from smelthouse.operators.joins import lookup, semi_join
from smelthouse.storage.scratch import materialize

# Texts are split into this many segments; a single edit changes one and leaves the rest intact.
_NUM_SEGMENTS = 4

# Deletion signature: hashes the prefix and suffix around a deleted character or an insertion point.
_DELETION_HASH_EXPR = (
    "xxhash64(block, left(text, kept), substr(text, kept + dropped + 1))"
)


def find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return all pairs in a block that differ by inserting, deleting or replacing one code point.

    ``texts`` must be materialized and have the columns ``block``, ``text`` and ``id``; within a
    block, texts and IDs must be unique and non-null. Each pair is returned once, as ``block``,
    ``text_a``, ``text_b``.

    Two texts are one edit apart if and only if they share a deletion signature, so joining on it
    yields only true matches, barring hash collisions, however large a block is. Since a text has
    two signatures per character, they are only generated for a segment if another text matches
    everything outside that segment.
    """
    edit_positions = _filter_duplicated_values(
        _split_into_segments(texts), "rest"
    ).selectExpr("block", "id", "explode(sequence(start, stop)) AS kept")
    signatures = materialize(
        texts.join(edit_positions.distinct(), ["block", "id"])
        .selectExpr(
            "*", "explode(IF(kept < length(text), array(0, 1), array(0))) AS dropped"
        )
        .selectExpr("block", "id", f"{_DELETION_HASH_EXPR} AS hole")
    )

    def add_suffix(rows: DataFrame, suffix: str) -> DataFrame:
        return rows.withColumnsRenamed({"id": f"id_{suffix}", "text": f"text_{suffix}"})

    shared = materialize(_filter_duplicated_values(signatures, "hole"))
    matches = lookup(
        add_suffix(shared, "a"), add_suffix(shared, "b"), ["block", "hole"], "inner"
    )
    pairs = matches.filter("id_a < id_b").select("block", "id_a", "id_b").distinct()
    # Verify the edit distance on the original texts to rule out hash collisions.
    return (
        pairs.join(add_suffix(texts, "a"), ["block", "id_a"])
        .join(add_suffix(texts, "b"), ["block", "id_b"])
        .filter(levenshtein("text_a", "text_b", 1) == 1)
        .select("block", "text_a", "text_b")
    )


def _split_into_segments(texts: DataFrame) -> DataFrame:
    """Return each segment's ``start`` and ``stop``, and a hash of the text outside it as ``rest``.

    Segment boundaries depend on the shorter text of a pair, so each text is segmented both for its
    own length and for one character less.
    """
    rest_hash = (
        "xxhash64(block, size, part, left(text, start), right(text, size - stop))"
    )
    return (
        texts.selectExpr("*", "explode(array(length(text) - 1, length(text))) AS size")
        .selectExpr("*", f"explode(sequence(0, {_NUM_SEGMENTS - 1})) AS part")
        .filter("size >= 0")
        .withColumn("start", expr(f"size * part div {_NUM_SEGMENTS}"))
        .withColumn("stop", expr(f"size * (part + 1) div {_NUM_SEGMENTS}"))
        .selectExpr("block", "id", "start", "stop", f"{rest_hash} AS rest")
    )


def _filter_duplicated_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows whose ``column`` value occurs more than once."""
    duplicates = rows.groupBy(column).count().filter("count > 1").select(column)
    return semi_join(rows, materialize(duplicates), column)
