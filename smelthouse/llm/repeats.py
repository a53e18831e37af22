"""Exact substring deduplication using a bucketed suffix array.

A *window* is the first ``min_bytes`` bytes of a suffix. Among identical windows, the earliest is
kept and the bytes of all others are removed. The full suffix array is never built. Its top-level
buckets are keyed by each window's minimizer q-gram, so identical windows share a bucket:

1. Shuffle runs of windows without their text to find candidates: runs whose bucket contains another
   run. This filters out most text.
2. Fetch the bytes of the candidate runs and deduplicate them by aggregation, keeping the earliest
   regardless of the number of copies.
3. Sort the remaining suffixes of each bucket by bucket-pointer refinement to find the first
   occurrence of every window. A bucket too large for one task, such as that of a phrase used in
   many contexts, is first split by longer q-grams, down to single windows if necessary.
4. Merge the candidate windows that are not first occurrences into spans and remove them.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    struct,
)

from smelthouse.llm.arrays import (
    flatten_bytes,
    is_singleton_run,
    find_item_indices,
    mask_to_spans,
    mix64,
    run_start_mask,
    ragged_indices,
)
from smelthouse.llm.documents import (
    doc_id,
    deduplicate_by_id,
    inner_join_annotations,
    pack_row,
    left_join_annotations,
)
from smelthouse.llm.suffixes import bucket_pointers, split_window_runs
from smelthouse.llm.tasks import map_groups, map_texts
from smelthouse.operators.frames import union_all
from smelthouse.operators.joins import semi_join, anti_join
from smelthouse.storage.scratch import materialize, materialize_result

# Q-gram sizes as fractions of a window. The first keys the buckets; the rest split oversized ones.
_GRAM_SIZE_RATIOS = (0.32, 0.8, 1.0)

_SEGMENT_SCHEMA = "doc_id bigint, start int, text binary"
_WINDOWS_SCHEMA = "doc_id bigint, start int, end int"
_SPANS_SCHEMA = "spans array<struct<start: int, end: int>>"


def find_repeats(
    docs: DataFrame, min_bytes: int = 100, max_bucket_runs: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes per document.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also starts
    earlier, either in a document with a smaller id or in the same document. Substrings may overlap,
    never cross documents, and are matched against the original input. Spans are maximal, zero-based
    byte ranges with an exclusive end. A task sorts at most ``max_bucket_runs`` runs of one bucket;
    this limit does not affect the results.

    A null text is treated as empty. Rows are deduplicated by id, keeping the greatest text. Rows
    with a null id are left intact and excluded from matching. Other columns are ignored, and empty
    input returns an empty result.
    """
    texts = deduplicate_by_id(docs.select(doc_id(), _text_bytes()))
    annotated_df = left_join_annotations(
        texts, _find_repeated_spans(texts, min_bytes, max_bucket_runs)
    )
    return map_texts(
        annotated_df,
        _report_removed_spans,
        f"doc_id bigint, n_bytes bigint, {_SPANS_SCHEMA}, kept binary",
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, max_bucket_runs: int = 4096
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each text, preserving all columns.

    Characters partially covered by a span are also removed. A null text stays null, and a document
    whose entire text is removed is kept with an empty text.
    """
    docs = deduplicate_by_id(docs)
    spans = _find_repeated_spans(
        docs.select(doc_id(), _text_bytes()), min_bytes, max_bucket_runs
    )
    packed_df = docs.select(doc_id(), _text_bytes(), pack_row(docs, replaced=["text"]))
    schema = packed_df.select("row", "text").schema
    cleaned_df = map_texts(
        left_join_annotations(packed_df, spans), _remove_spans, schema.toNullable()
    )
    return cleaned_df.select("row.*", col("text").cast("string")).to(
        docs.schema.toNullable()
    )


def _text_bytes() -> Column:
    return col("text").cast("string").cast("binary").alias("text")


def _find_repeated_spans(
    texts: DataFrame, window: int, max_bucket_runs: int
) -> DataFrame:
    """Return the repeated ``spans`` per document, omitting documents that have none."""
    if window < 1:
        raise ValueError("a repeat must be at least one byte long")
    gram_sizes = sorted({max(1, round(ratio * window)) for ratio in _GRAM_SIZE_RATIOS})

    def build_spans() -> DataFrame:
        candidates = materialize(
            _find_candidate_windows(texts.dropna(), window, gram_sizes[0])
        )
        extract_segments = partial(_extract_segments, window)
        segments = materialize(
            map_texts(
                inner_join_annotations(texts, candidates),
                extract_segments,
                _SEGMENT_SCHEMA,
            )
        )
        first_occurrences = _find_first_occurrences(
            segments, window, gram_sizes, max_bucket_runs
        )
        # Swap bounds to subtract first occurrences from candidates: a repeat ends where one starts.
        boundaries = candidates.select("doc_id", inline("spans")).unionByName(
            first_occurrences.selectExpr("doc_id", "end AS start", "start AS end")
        )
        window_spans = _sort_span_boundaries(boundaries).select(
            "doc_id", inline(arrays_zip("start", "end"))
        )
        byte_spans = window_spans.filter("start < end").withColumn(
            "end", col("end") + (window - 1)
        )
        return _merge_spans(byte_spans)

    return materialize_result(texts.sparkSession, build_spans)


def _find_candidate_windows(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Return each document's ``spans`` of window positions whose bucket contains another run."""
    schema = f"bucket bigint, {_WINDOWS_SCHEMA}, is_shared boolean"
    runs = map_texts(
        texts, partial(_list_runs, window, gram), schema, piece_bytes=8 << 20
    )
    bucket_size = count("*").over(Window.partitionBy("bucket"))
    return _merge_spans(
        runs.withColumn("runs", bucket_size).filter("is_shared OR runs > 1")
    )


def _find_first_occurrences(
    segments: DataFrame, window: int, gram_sizes: list[int], max_bucket_runs: int
) -> DataFrame:
    """Return the spans of window positions in ``segments`` that have no earlier occurrence."""
    first_occurrences = []
    for gram in gram_sizes:
        all_runs = map_texts(
            segments,
            partial(_extract_runs, window, gram),
            f"bucket bigint, {_SEGMENT_SCHEMA}",
        )
        earliest = F.min(struct("doc_id", "start")).alias("earliest")
        runs = (
            all_runs.groupBy("bucket", "text")
            .agg(earliest)
            .select("bucket", "earliest.*", "text")
        )
        runs = materialize(runs)
        bucket_sizes = runs.groupBy("bucket").count()
        oversized_buckets = materialize(
            bucket_sizes.filter((col("count") > max_bucket_runs) & lit(gram < window))
        )
        sortable_runs = anti_join(runs, oversized_buckets, "bucket")
        find_first = partial(_find_first_in_buckets, window)
        first_occurrences.append(
            materialize(
                map_groups(
                    sortable_runs, "bucket", find_first, _WINDOWS_SCHEMA, 1 << 18
                )
            )
        )
        if oversized_buckets.isEmpty():
            break
        segments = semi_join(runs, oversized_buckets, "bucket")
    return union_all(first_occurrences)


def _sort_span_boundaries(spans: DataFrame) -> DataFrame:
    """Collect and sort each document's starts and ends separately; text length bounds the count."""
    boundaries = (
        sort_array(collect_list(name)).alias(name) for name in ("start", "end")
    )
    return spans.groupBy("doc_id").agg(*boundaries)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ``spans`` by finding the gaps between them."""
    gaps_expr = """filter(
        zip_with(array_prepend(end, NULL), start, (since, until) -> struct(since, until)),
        gap -> coalesce(gap.since < gap.until, true)) AS gaps"""
    spans_expr = """zip_with(
        array_compact(gaps.until), array_compact(gaps.since),
        (start, end) -> struct(start, end)) AS spans"""
    return (
        _sort_span_boundaries(spans)
        .selectExpr("doc_id", gaps_expr)
        .selectExpr("doc_id", spans_expr)
    )


def _list_runs(window: int, gram: int, rows: pa.RecordBatch) -> list:
    """List the window runs in a batch, flagging those that share a bucket within it.

    Flagged runs are already known candidates, so only the first keeps its bucket key. The rest are
    salted to avoid skew.
    """
    data, offsets = flatten_bytes(rows["text"])
    buckets, starts, counts = split_window_runs(data, offsets, window, gram)
    row_indices = find_item_indices(offsets, starts)
    order = np.argsort(buckets, kind="stable")
    is_bucket_start = run_start_mask(buckets[order])
    is_shared = np.zeros(len(buckets), bool)
    is_shared[order] = ~is_singleton_run(is_bucket_start)
    salted_indices = order[~is_bucket_start]
    buckets[salted_indices] ^= mix64(starts[salted_indices].view(np.uint64)).view(
        np.int64
    )
    starts -= offsets[row_indices]
    return [
        buckets,
        rows["doc_id"].take(row_indices),
        starts,
        starts + counts,
        is_shared,
    ]


def _extract_segments(window: int, rows: pa.RecordBatch) -> list:
    texts = rows["text"].to_pylist()
    spans = rows["spans"].flatten()
    row_indices = rows["spans"].value_parent_indices()
    locations = zip(
        row_indices.to_pylist(), *(boundary.to_pylist() for boundary in spans.flatten())
    )
    segments = [
        texts[row_index][start : end + window - 1]
        for row_index, start, end in locations
    ]
    return [rows["doc_id"].take(row_indices), spans.field("start"), segments]


def _to_document_positions(
    rows: pa.RecordBatch, offsets: np.ndarray, positions: np.ndarray
) -> list:
    """Map positions in the concatenated texts of ``rows`` to document ids and document offsets."""
    row_indices = find_item_indices(offsets, positions)
    starts = rows["start"].to_numpy()[row_indices] + positions - offsets[row_indices]
    return [rows["doc_id"].take(row_indices), starts]


def _extract_runs(window: int, gram: int, rows: pa.RecordBatch) -> list:
    data, offsets = flatten_bytes(rows["text"])
    buckets, starts, counts = split_window_runs(data, offsets, window, gram)
    buffer = data.tobytes()
    ends = starts + counts + window - 1
    texts = [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return [buckets, *_to_document_positions(rows, offsets, starts), texts]


def _find_first_in_buckets(window: int, rows: pa.RecordBatch) -> list:
    """Find the first occurrence of each window in a batch of complete buckets.

    In a bucket with a single run, every window is a first occurrence.
    """
    is_singleton = is_singleton_run(run_start_mask(rows["bucket"].to_numpy()))
    tied_runs = rows.filter(~is_singleton).sort_by(
        [("doc_id", "ascending"), ("start", "ascending")]
    )
    rows = pa.concat_batches([tied_runs, rows.filter(is_singleton)])
    data, offsets = flatten_bytes(rows["text"])
    run_indices, window_offsets = ragged_indices(np.diff(offsets) - window + 1)
    is_first = np.zeros(len(data), bool)
    is_first[offsets[run_indices] + window_offsets] = True

    tied_bytes = offsets[len(tied_runs)]
    suffixes = np.flatnonzero(is_first[:tied_bytes])
    pointers = bucket_pointers(
        data[:tied_bytes], offsets[: len(tied_runs) + 1], window
    )[suffixes]
    earliest = np.full(tied_bytes, tied_bytes)
    np.minimum.at(earliest, pointers, suffixes)
    is_first[suffixes] = earliest[pointers] == suffixes

    positions, counts = mask_to_spans(is_first, offsets)
    doc_ids, starts = _to_document_positions(rows, offsets, positions)
    return [doc_ids, starts, starts + counts]


def _split_around_spans(text: bytes, spans: list[dict]) -> list[bytes]:
    padded_spans = [{"end": 0}, *spans, {"start": len(text)}]
    return [
        text[prev_span["end"] : next_span["start"]]
        for prev_span, next_span in pairwise(padded_spans)
    ]


def _report_removed_spans(rows: pa.RecordBatch) -> list:
    texts = [text or b"" for text in rows["text"].to_pylist()]
    spans = [doc_spans or [] for doc_spans in rows["spans"].to_pylist()]
    cleaned_texts = [
        b"".join(parts) for parts in map(_split_around_spans, texts, spans)
    ]
    return [rows["doc_id"], list(map(len, texts)), spans, cleaned_texts]


def _remove_spans(rows: pa.RecordBatch) -> list:
    def remove_from_text(text: bytes | None, spans: list[dict] | None) -> bytes | None:
        if not spans:
            return text
        return "".join(
            part.decode(errors="ignore") for part in _split_around_spans(text, spans)
        ).encode()

    return [
        rows["row"],
        list(
            map(remove_from_text, rows["text"].to_pylist(), rows["spans"].to_pylist())
        ),
    ]
