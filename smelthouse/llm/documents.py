"""Shared helpers for normalizing and deduplicating documents and joining annotations to them."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from smelthouse.operators.joins import fits_broadcast, lookup, semi_join, anti_join
from smelthouse.storage.scratch import materialize

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum number of 64-bit rows in the bitmap of annotated document ids.
_BITMAP_ROWS = 1 << 19


def doc_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def pack_row(docs: DataFrame, replaced: Collection[str] = ()) -> Column:
    """Pack all columns but ``replaced`` into a ``row`` struct so temporary columns can't clash."""
    names = (
        name.replace("`", "``") for name in docs.columns if name.lower() not in replaced
    )
    return struct(*(f"`{name}`" for name in names)).alias("row")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last and all rows with null ids.

    Only the ids and the rows with duplicate ids are shuffled. If there are duplicates, the result
    is materialized so that a retried task reads its rows in the same order.
    """
    counts = docs.select(doc_id()).dropna().groupBy("doc_id").count()
    duplicate_ids = counts.filter("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = materialize(duplicate_ids)
    rows = docs.select(doc_id(), pack_row(docs))
    max_row = max_by("row", struct("row.text", to_json("row"))).alias("row")
    deduped = semi_join(rows, duplicate_ids, "doc_id").groupBy("doc_id").agg(max_row)
    return materialize(
        anti_join(rows, duplicate_ids, "doc_id").unionByName(deduped).select("row.*")
    )


def left_join_annotations(rows: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left-join materialized ``annotations``, at most one per ``doc_id``, to wide rows.

    A fixed-size bitmap acts as a Bloom filter, letting rows that definitely have no match skip the
    shuffle. It becomes less selective as annotations grow, but the result is the same.
    """
    if fits_broadcast(annotations):
        return lookup(rows, annotations, "doc_id")
    candidates, unmatched = _split_by_bitmap(rows, annotations)
    joined = lookup(candidates, annotations, "doc_id", keys_like=rows, hot_in="rows")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def inner_join_annotations(rows: DataFrame, annotations: DataFrame) -> DataFrame:
    """Like :func:`left_join_annotations`, but drop rows that have no annotation."""
    candidates = (
        rows if fits_broadcast(annotations) else _split_by_bitmap(rows, annotations)[0]
    )
    return lookup(
        candidates, annotations, "doc_id", "inner", keys_like=rows, hot_in="rows"
    )


def _split_by_bitmap(
    rows: DataFrame, annotations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may have an annotation and those that definitely don't."""
    slot = pmod(xxhash64("doc_id"), lit(_BITMAP_ROWS)).alias("_slot")
    bit = expr("shiftleft(1L, pmod(hash(doc_id), 64))")
    bitmap = annotations.groupBy(slot).agg(bit_or(bit).alias("_bits"))
    joined = rows.select("*", slot).join(broadcast(bitmap), "_slot", "left")
    is_set = coalesce(col("_bits").bitwiseAND(bit) != 0, lit(False))
    return joined.filter(is_set).select(rows.columns), joined.filter(~is_set).select(
        rows.columns
    )
