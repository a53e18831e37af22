"""Brute-force reference implementations of the corpus operators."""

import re
from collections import defaultdict
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, min(len(words), 1)))
    }


def find_near_duplicate_groups(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    """Return (ID, shingle count, component ID, keep flag) for each (ID, text) row."""
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id in sorted(sets):
        for shingle in sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    component = {doc_id: doc_id for doc_id in sets}
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {pair for ids in posting_lists for pair in combinations(ids, 2)}:
        low, high = sorted([component[a], component[b]])
        if low != high and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(
            sets[a] | sets[b]
        ):
            component = {
                key: low if value == high else value for key, value in component.items()
            }
    return [
        (key, len(sets[key]), value, key == value) for key, value in component.items()
    ]


def remove_repeated_spans(rows: list[tuple], window: int) -> list[tuple]:
    """Return (ID, byte length, removed spans, remaining bytes) for each (ID, text) row."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((doc_id, len(data), spans, remaining))
    return results
