"""Sort suffixes within a single task, to a depth of the minimum repeat length."""

import numpy as np

from smelthouse.llm.arrays import (
    pack_byte_ngrams,
    is_singleton_run,
    find_item_indices,
    mix64,
    run_start_mask,
    ragged_indices,
)

_GRAM_BYTES = 8

# Limit the number of windows per run to bound the row size.
_MAX_WINDOWS_PER_RUN = 128

# Number of windows hashed per batch, regardless of text length.
_WINDOW_BATCH_SIZE = 1 << 15


def bucket_pointers(data: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """Return the start of each suffix's bucket in the suffix array sorted to ``depth`` bytes.

    Among suffixes with at least ``depth`` bytes remaining in their text, two get the same pointer
    if and only if those bytes are equal. Lexicographically smaller bytes get a smaller pointer.

    Implements the bucket-pointer refinement of Schürmann and Stoye, "An Incomplex Algorithm for Fast
    Suffix Array Construction" (2007). Suffixes are bucketed by their first q bytes. Each bucket with
    multiple suffixes is then sorted by the pointers of the suffixes at a later offset. Those are
    already refined, so the depth doubles with each iteration and no byte is compared again.
    """
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    pointers = np.zeros(len(data), np.int64)
    sorted_depth = min(_GRAM_BYTES, depth)
    tied = np.flatnonzero(remaining_bytes >= sorted_depth)
    tied = _refine_buckets(
        pointers, tied, pack_byte_ngrams(data, sorted_depth)[tied].byteswap()
    )
    while sorted_depth < depth and len(tied):
        step = min(sorted_depth, depth - sorted_depth)
        sorted_depth += step
        tied = tied[remaining_bytes[tied] >= sorted_depth]
        tied = _refine_buckets(
            pointers, tied, pointers[tied] * len(data) + pointers[tied + step]
        )
    return pointers


def _refine_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Split buckets by ``keys``, which must sort by bucket first; return suffixes still tied."""
    order = np.argsort(keys, kind="stable")
    suffixes = suffixes[order]
    is_bucket_start = run_start_mask(keys[order])
    positions = np.arange(len(suffixes))
    old_bucket_starts = np.maximum.accumulate(
        positions * run_start_mask(pointers[suffixes])
    )
    pointers[suffixes] += (
        np.maximum.accumulate(positions * is_bucket_start) - old_bucket_starts
    )
    return suffixes[~is_singleton_run(is_bucket_start)]


def split_window_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each text's windows into runs and return each run's bucket, start and window count.

    A window is bucketed by its minimizer: the q-gram of ``gram`` bytes with the smallest hash.
    Identical windows always share a bucket and adjacent ones usually do, so a run spans dozens.

    A run ends where the minimizer position changes, so the windows in a single-run bucket are all
    distinct. In periodic text, consecutive runs of the same bucket are merged, except the first.
    """
    change_points, buckets = _select_minimizers(data, window, gram)
    ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([change_points, offsets, ends]), kind="stable")
    boundaries = boundaries[run_start_mask(boundaries)]
    text_indices = find_item_indices(offsets, boundaries[:-1])
    in_text = boundaries[:-1] < ends[text_indices]
    starts = boundaries[:-1][in_text]
    counts = np.diff(boundaries)[in_text]
    text_indices = text_indices[in_text]
    buckets = buckets[find_item_indices(change_points, starts)]

    is_first = run_start_mask(buckets, text_indices)
    group_starts = np.flatnonzero(is_first | np.roll(is_first, 1))
    counts = np.add.reduceat(counts, group_starts)
    run, chunk = ragged_indices(-(-counts // _MAX_WINDOWS_PER_RUN))
    counts = np.minimum(
        counts[run] - chunk * _MAX_WINDOWS_PER_RUN, _MAX_WINDOWS_PER_RUN
    )
    return (
        buckets[group_starts[run]].view(np.int64),
        starts[group_starts[run]] + chunk * _MAX_WINDOWS_PER_RUN,
        counts,
    )


def _select_minimizers(
    data: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the minimizer position changes, and each minimizer's hash."""
    change_points = [np.zeros(0, np.int64)]
    hashes = [np.zeros(0, np.uint64)]
    prev_position = -1
    for start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        gram_hashes = _hash_grams(
            data[start : start + _WINDOW_BATCH_SIZE + window - 1], gram
        )
        ranks = gram_hashes << np.uint64(32) | np.arange(
            len(gram_hashes), dtype=np.uint64
        )
        covered_bytes = gram
        while covered_bytes < window:
            step = min(covered_bytes - gram + 1, window - covered_bytes)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            covered_bytes = covered_bytes + step
        positions = ranks.astype(np.uint32)
        is_run_start = run_start_mask(positions)
        is_run_start[0], prev_position = start + int(
            positions[0]
        ) != prev_position, start + int(positions[-1])
        change_points.append(start + np.flatnonzero(is_run_start))
        hashes.append(gram_hashes[positions[is_run_start]])
    return np.concatenate(change_points), np.concatenate(hashes)


def _hash_grams(data: np.ndarray, gram: int) -> np.ndarray:
    covered_bytes = min(_GRAM_BYTES, gram)
    hashes = mix64(
        pack_byte_ngrams(data, covered_bytes)[: len(data) - covered_bytes + 1]
    )
    while covered_bytes < gram:
        step = min(covered_bytes, gram - covered_bytes)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered_bytes = covered_bytes + step
    return hashes
