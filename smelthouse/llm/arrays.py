"""Ragged arrays: texts or lists stored as flat values plus offsets for vectorized processing.

Item ``i`` of ``(values, offsets)`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RaggedArray = tuple[np.ndarray, np.ndarray]

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Mask n keeps the first n bytes of a little-endian 64-bit integer.
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def flatten_bytes(items: pa.Array, dtype: type = np.uint8) -> RaggedArray:
    """View a string or binary array as a ragged array of ``dtype``, treating nulls as empty."""
    items = items.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = items.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        items.offset : items.offset + len(items) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def flatten_lists(items: pa.Array) -> RaggedArray:
    """Convert a numeric list array to a ragged array, treating null lists as empty."""
    sizes = pc.list_value_length(items).fill_null(0).to_numpy()
    return items.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding each item's raw bytes."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_matrix(matrix: np.ndarray) -> RaggedArray:
    """Convert a matrix to a ragged array with one item per row."""
    return matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's item index and its position within that item, given the item sizes."""
    item_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        item_indices,
        np.arange(len(item_indices)) - sizes_to_offsets(sizes)[item_indices],
    )


def find_item_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any of ``keys`` changes."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal keys."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def is_singleton_run(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the runs of length one, given the result of :func:`run_start_mask`."""
    return is_run_start & np.roll(is_run_start, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def pack_byte_ngrams(data: np.ndarray, size: int = 8) -> np.ndarray:
    """Pack ``size`` bytes (at most 8) from each position into a uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    ngrams = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return ngrams if size == 8 else ngrams & _BYTE_MASKS[size]


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    ngrams = pack_byte_ngrams(data)
    hashes = mix64(ngrams[starts] & _BYTE_MASKS[np.minimum(sizes, 8)]) + sizes.astype(
        np.uint64
    )
    long_spans = np.flatnonzero(sizes > 8)
    spans, blocks = ragged_indices((sizes[long_spans] - 1) // 8)
    spans = long_spans[spans]
    offsets = 8 * (blocks + 1)
    tail = (
        ngrams[starts[spans] + offsets]
        & _BYTE_MASKS[np.minimum(sizes[spans] - offsets, 8)]
    )
    np.add.at(hashes, spans, mix64(mix64(tail) + offsets.astype(np.uint64)))
    return hashes


def mask_to_spans(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each run of true values, splitting runs at item boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each run of bytes other than ASCII whitespace."""
    return mask_to_spans((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)
