"""Byte-pair encoding that encodes text shared by several documents only once.

1. Content-defined chunking splits every text with a rolling hash. Boundaries depend only on the
   preceding bytes, so a passage is split the same way wherever it occurs. Only the chunk digests
   are shuffled.
2. Each chunk found in several documents is encoded from the first of them, and its token ids are
   joined back to all of them. The other chunks are encoded locally, with adjacent ones merged.
3. A chunk boundary may fall inside a token, so the words around each boundary are re-encoded,
   expanding outwards until the new ids match the existing ones.

The ids are identical to those the ``tokenizers`` library produces for the whole text.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, collect_list, collect_set, struct
from xxhash import xxh3_128_digest

from smelthouse.llm.arrays import (
    RaggedArray,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_lists,
    find_item_indices,
)
from smelthouse.llm.documents import (
    doc_id,
    inner_join_annotations,
    sanitized_text,
    left_join_annotations,
)
from smelthouse.llm.tasks import map_batches, map_texts
from smelthouse.llm.tokenizer import ByteBpe, load_tokenizer, read_definition
from smelthouse.operators.joins import lookup
from smelthouse.storage.scratch import materialize, materialize_result

# Base (odd) and window size in bytes (a power of two) of the polynomial rolling hash.
_HASH_BASE, _HASH_BYTES = 0x9E3779B1, 16

_PIECE_BYTES = 2 << 20


def encode(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    chunk_bytes: int = 512,
    with_decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` per row, without special tokens, truncation or padding.

    ``tokenizer_file`` is a byte-level BPE, by default the one in ``TOKENIZER_DIR``. ``chunk_bytes``
    is the target chunk size and never affects the ids. ``with_decoded`` adds ``decoded``, the
    result of :func:`decode` on the ids, without another round trip to Python.

    A null or empty text yields no token ids. Duplicate rows and rows with a null ``doc_id`` each
    produce their own output row. Other columns are ignored, and empty input gives an empty result.
    """
    definition = read_definition(tokenizer_file)
    texts = docs.select(doc_id(), sanitized_text())
    shared = materialize_result(
        docs.sparkSession, lambda: _encode_shared_chunks(texts, definition, chunk_bytes)
    )
    encode_fn = partial(_encode_texts, definition, chunk_bytes, with_decoded)
    schema = "doc_id bigint, token_ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_texts(
        left_join_annotations(texts, shared), encode_fn, schema, _PIECE_BYTES
    )


def decode(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced
    with U+FFFD.
    """
    rows = encoded.select(doc_id(), array_compact("token_ids").alias("token_ids"))
    decode_fn = partial(_decode_ids, read_definition(tokenizer_file))
    return map_batches(rows, decode_fn, "doc_id bigint, text string")


def chunk_offsets(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return offsets that split the texts into non-empty chunks at UTF-8 character boundaries."""
    hashes, window = data * np.uint32(_HASH_BASE), 1
    while window < _HASH_BYTES:
        hashes = (
            hashes[:-window] * np.uint32(pow(_HASH_BASE, window, 1 << 32))
            + hashes[window:]
        )
        window *= 2
    cuts = np.flatnonzero(hashes[:-1] < (1 << 32) // chunk_bytes) + _HASH_BYTES
    within_text = cuts - offsets[find_item_indices(offsets, cuts)] >= _HASH_BYTES
    cuts = np.union1d(cuts[within_text & (data[cuts] & 0xC0 != 0x80)], offsets)
    return np.union1d(cuts[1:][np.diff(cuts) >= chunk_bytes // 8], offsets)


def _encode_shared_chunks(
    texts: DataFrame, definition: str, chunk_bytes: int
) -> DataFrame:
    """Encode shared chunks and collect their digests and token ids per document as ``shared``."""
    chunk_fn = partial(_list_chunks, chunk_bytes)
    chunks = materialize(
        map_texts(texts.dropna(), chunk_fn, "doc_id bigint, digest binary")
    )
    doc_id_ranges = chunks.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id")
    )
    by_first_doc = doc_id_ranges.filter("doc_id != last_id").groupBy("doc_id")
    to_encode = materialize(by_first_doc.agg(collect_list("digest").alias("wanted")))
    encode_fn = partial(_encode_selected_chunks, definition, chunk_bytes)
    encoded = map_texts(
        inner_join_annotations(texts, to_encode),
        encode_fn,
        "digest binary, ids binary",
        _PIECE_BYTES,
    )
    encoded = materialize(encoded.distinct())
    matched = lookup(chunks, encoded, "digest", "inner", hot_in="rows")
    return matched.groupBy("doc_id").agg(
        collect_set(struct("digest", "ids")).alias("shared")
    )


def _hash_chunks(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    view = memoryview(data)
    return pa.array(
        [xxh3_128_digest(view[a:b]) for a, b in pairwise(bounds.tolist())], pa.binary()
    )


def _list_chunks(chunk_bytes: int, rows: pa.RecordBatch) -> list:
    data, offsets = flatten_bytes(rows["text"])
    bounds = chunk_offsets(data, offsets, chunk_bytes)
    return [
        rows["doc_id"].take(find_item_indices(offsets, bounds[:-1])),
        _hash_chunks(data, bounds),
    ]


def _encode_selected_chunks(
    definition: str, chunk_bytes: int, rows: pa.RecordBatch
) -> list:
    data, offsets = flatten_bytes(rows["text"])
    bounds = chunk_offsets(data, offsets, chunk_bytes)
    digests = _hash_chunks(data, bounds)
    indices = pc.index_in(rows["wanted"].flatten().unique(), digests).drop_null()
    chunks = to_binary_array(data, bounds).take(indices)
    ids = load_tokenizer(definition).encode(*flatten_bytes(chunks))
    return [digests.take(indices), to_binary_array(*ids)]


def _encode_texts(
    definition: str, chunk_bytes: int, with_decoded: bool, rows: pa.RecordBatch
) -> list:
    tokenizer = load_tokenizer(definition)
    data, offsets = flatten_bytes(rows["text"])
    shared = rows["shared"].flatten()
    if len(shared):
        bounds = chunk_offsets(data, offsets, chunk_bytes)
        initial_ids, part_bounds = _ids_by_chunk(
            tokenizer, (data, offsets), bounds, shared
        )
        ids = _reencode_boundaries(tokenizer, (data, offsets), initial_ids, part_bounds)
    else:
        ids = tokenizer.encode(data, offsets)
    columns = [rows["doc_id"], to_list_array(*ids)]
    return [*columns, tokenizer.decode(*ids)] if with_decoded else columns


def _ids_by_chunk(
    tokenizer: ByteBpe, texts: RaggedArray, bounds: np.ndarray, shared: pa.StructArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids of shared chunks and the spans between them, and their boundaries."""
    data, offsets = texts
    indices = (
        pc.index_in(_hash_chunks(data, bounds), shared.field("digest"))
        .fill_null(-1)
        .to_numpy()
    )
    is_shared = indices >= 0
    begins_text = np.isin(bounds[:-1], offsets)
    begins_part = is_shared | np.roll(is_shared, 1) | begins_text
    parts = to_binary_array(data, np.append(bounds[:-1][begins_part], len(data)))

    indices = indices[begins_part]
    is_unshared = indices < 0
    unshared_ids = to_binary_array(
        *tokenizer.encode(*flatten_bytes(parts.filter(is_unshared)))
    )
    indices[is_unshared] = len(shared) + np.arange(len(unshared_ids))
    all_ids = pa.concat_arrays(
        [shared.field("ids").cast(unshared_ids.type), unshared_ids]
    )
    return (
        flatten_bytes(all_ids.take(indices), np.int32)[0],
        bounds[:-1][begins_part & ~begins_text],
    )


def _reencode_boundaries(
    tokenizer: ByteBpe, texts: RaggedArray, ids: np.ndarray, part_bounds: np.ndarray
) -> RaggedArray:
    """Re-encode the words at part boundaries, then the neighbours of changed words until stable."""
    data, offsets = texts
    word_bounds = tokenizer.word_offsets(data, offsets)
    words = to_binary_array(data, word_bounds)
    token_ends = np.cumsum(tokenizer.token_bytes[ids])
    word_ids = to_binary_array(
        ids, np.searchsorted(token_ends, word_bounds, side="right")
    )
    pending = np.unique(find_item_indices(word_bounds, part_bounds))
    while len(pending):
        new_ids = tokenizer.encode_words(words.take(pending))
        differs = pc.not_equal(new_ids, word_ids.take(pending)).to_numpy(
            zero_copy_only=False
        )
        changed = pending[differs]
        if len(changed):
            is_changed = np.bincount(changed, minlength=len(words)) > 0
            word_ids = pc.replace_with_mask(
                word_ids, is_changed, new_ids.filter(differs)
            )
        pending = np.unique(np.clip([changed - 1, changed + 1], 0, len(words) - 1))
    ids, id_offsets = flatten_bytes(word_ids, np.int32)
    return ids, id_offsets[np.searchsorted(word_bounds, offsets)]


def _decode_ids(definition: str, rows: pa.RecordBatch) -> list:
    return [
        rows["doc_id"],
        load_tokenizer(definition).decode(*flatten_lists(rows["token_ids"])),
    ]
