"""Build, MinHash and compare sets of word shingles within a single task."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smelthouse.llm.arrays import (
    RaggedArray,
    flatten_bytes,
    mix64,
    sizes_to_offsets,
    run_start_mask,
    hash_spans,
    ragged_indices,
    find_word_spans,
)

NUM_MINHASHES = 128

# Sets are compared by multiplying membership matrices in blocks of this many cells. The limit also
# keeps the sums exact in float32.
_MATRIX_CELLS = 1 << 22


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the sorted 64-bit hashes of each text's distinct, ASCII-lowercased word shingles.

    A text with fewer than ``shingle_size`` words yields one shingle of all its words. A text with
    no words yields none.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    starts, sizes = find_word_spans(data, offsets)
    n_words = np.diff(np.searchsorted(starts, offsets))
    padded_offsets = sizes_to_offsets(n_words + shingle_size)
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    text_indices, positions = ragged_indices(n_words)
    word_hashes[padded_offsets[text_indices] + positions] = hash_spans(
        data, starts, sizes
    )

    hashes = word_hashes
    for shift in range(1, shingle_size):
        hashes = mix64(hashes[:-1]) + word_hashes[shift:]
    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    text_indices, positions = ragged_indices(counts)
    hashes = mix64(hashes[padded_offsets[text_indices] + positions])
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_first = run_start_mask(hashes, text_indices)
    return hashes[is_first], sizes_to_offsets(is_first)[offsets]


def compute_minhash_signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return 16 bits of each set's minimum hash under each of ``NUM_MINHASHES`` permutations.

    The fraction of matching signature values approximates the Jaccard similarity of two sets. An
    empty set gets an all-zero signature.
    """
    signatures = np.zeros((len(offsets) - 1, NUM_MINHASHES), np.uint16)
    non_empty = np.flatnonzero(np.diff(offsets))
    odd_hashes = hashes.astype(np.uint32) | 1
    permuted = np.empty_like(odd_hashes)
    for i, multiplier in enumerate(
        mix64(np.arange(NUM_MINHASHES, dtype=np.uint64)).astype(np.uint32)
    ):
        np.multiply(odd_hashes, multiplier | 1, out=permuted)
        signatures[non_empty, i] = (
            np.minimum.reduceat(permuted, offsets[non_empty]) >> 1
        )
    return signatures


def find_component_roots(
    hashes: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the smallest index in each set's connected component.

    Two sets are adjacent if their Jaccard similarity is at least ``threshold``. Expects a small
    number of non-empty sets.
    """
    intersection = np.diag(sizes)
    for membership in _membership_matrices(hashes, sizes):
        intersection += (membership @ membership.T).astype(np.int64)
    union = sizes[:, None] + sizes - intersection
    adjacency = intersection * threshold.denominator >= union * threshold.numerator
    roots = np.arange(len(sizes))
    while (
        (min_roots := np.where(adjacency, roots, len(sizes)).min(axis=1)) != roots
    ).any():
        roots = min_roots[min_roots]
    return roots


def _membership_matrices(hashes: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield column blocks of a matrix with one row per set and one column per shared shingle."""
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    n_columns = int(is_shared.sum())
    block_width = _MATRIX_CELLS // len(sizes)
    for start in range(0, n_columns, block_width):
        membership = np.zeros(
            (len(sizes), min(block_width, n_columns - start)), np.float32
        )
        in_block = (columns >= start) & (columns < start + block_width)
        membership[set_indices[in_block], columns[in_block] - start] = 1
        yield membership
