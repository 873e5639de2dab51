"""Find maximal repeats in a small set of short texts using an enhanced suffix array.

Suffixes that share a prefix form an interval of the suffix array, and these longest common prefix
(LCP) intervals nest like the nodes of a suffix tree. A single stack-based pass traverses them
bottom-up (Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays",
2004). An interval's prefix cannot be extended to the right; if the bytes preceding its suffixes
differ, it is a maximal repeat, and the interval lists all its occurrences.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from quoteloom.llm.batches import (
    slice_by_weight,
    flatten_to_bytes,
    counts_to_offsets,
    expand_ranges,
    find_run_starts,
)

# Sentinel for the byte preceding a set of suffixes when it varies or one of them starts its text.
_LEFT_DIVERSE = -1
_SUFFIXES_PER_SORT = 1 << 15
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class Occurrences(NamedTuple):
    """Parallel arrays with one entry per occurrence, ordered by repeat index."""

    repeat: np.ndarray
    length: np.ndarray
    text: np.ndarray
    offset: np.ndarray


def find_maximal_repeats(
    texts: pa.Array, copy_counts: np.ndarray, min_length: int
) -> Iterator[Occurrences]:
    """Yield maximal repeats of at least `min_length` bytes, never splitting one across results.

    Every text must be at least that long. `copy_counts` gives how many identical texts each
    one represents.
    """
    data, offsets = flatten_to_bytes(texts)
    text_idx, start = expand_ranges(offsets[:-1], np.diff(offsets) - min_length + 1)
    left_bytes = np.where(
        start > offsets[text_idx], data[start - 1].astype(np.int16), _LEFT_DIVERSE
    )
    prefix_hashes = hash_substrings(data, min_length)[start]
    padded = np.pad(data, (0, np.diff(offsets).max() + 4))
    for suffixes in _partition_candidate_suffixes(
        prefix_hashes, left_bytes, copy_counts[text_idx]
    ):
        suffix_lengths = offsets[text_idx[suffixes] + 1] - start[suffixes]
        order, lcp = _sort_suffixes(padded, start[suffixes], suffix_lengths)
        suffixes = suffixes[order]
        lcp[lcp < min_length] = 0
        duplicate_lcp = np.where(
            copy_counts[text_idx[suffixes]] > 1, suffix_lengths[order], 0
        )
        intervals = list(
            _find_left_diverse_intervals(lcp, duplicate_lcp, left_bytes[suffixes])
        )
        if intervals:
            length, first_rank, last_rank = np.array(intervals).T
            repeat_idx, rank = expand_ranges(first_rank, last_rank - first_rank + 1)
            matches = suffixes[rank]
            offset_in_text = start[matches] - offsets[text_idx[matches]]
            yield Occurrences(
                repeat_idx, length[repeat_idx], text_idx[matches], offset_in_text
            )


def hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of every substring of `length` bytes by prefix doubling."""
    hashes, covered = data.astype(np.uint64), 1
    while covered < length:
        step = min(covered, length - covered)
        extended = hashes[:-step] * np.uint64(pow(_GOLDEN_RATIO, covered, 1 << 64))
        extended += hashes[step:]
        hashes, covered = extended, covered + step
    return hashes * np.uint64(_GOLDEN_RATIO)


def _partition_candidate_suffixes(
    prefix_hashes: np.ndarray, left_bytes: np.ndarray, copy_counts: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield independently sortable suffix partitions, pruning subtrees with no maximal repeat.

    Suffixes with the same prefix hash form a subtree. If its root is not left-diverse, none of its
    descendants are.
    """
    order = np.argsort(prefix_hashes)
    subtree_starts = find_run_starts(prefix_hashes[order])
    left_bytes = left_bytes[order]
    min_left = np.minimum.reduceat(left_bytes, subtree_starts)
    max_left = np.maximum.reduceat(left_bytes, subtree_starts)
    is_repeated = np.add.reduceat(copy_counts[order], subtree_starts) > 1
    is_candidate = is_repeated & ((min_left == _LEFT_DIVERSE) | (min_left != max_left))
    sizes = np.diff(subtree_starts, append=len(order))
    order = order[np.repeat(is_candidate, sizes)]
    offsets = counts_to_offsets(sizes[is_candidate])
    for subtrees in slice_by_weight(sizes[is_candidate], _SUFFIXES_PER_SORT):
        yield order[offsets[subtrees.start] : offsets[subtrees.stop]]


def _sort_suffixes(
    padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes' lexicographic order and each one's LCP length with its successor."""
    width = int(lengths.max()) + 4
    keys = sliding_window_view(padded, width)[starts]
    keys *= np.arange(width) < lengths[:, None]
    # Append the length to distinguish zero padding from real zero bytes in a suffix.
    keys[:, -4:] = lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
    order = np.argsort(keys.view(f"S{width}").ravel(), kind="stable")
    keys, lengths = keys[order], lengths[order]
    mismatches = keys[1:] != keys[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return order, np.append(lcp, 0)


def _find_left_diverse_intervals(
    next_lcps: np.ndarray, duplicate_lcps: np.ndarray, left_bytes: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield the prefix length, first rank and last rank of every left-diverse LCP interval."""
    stack = [(0, 0, _LEFT_DIVERSE)]
    suffixes = zip(next_lcps.tolist(), duplicate_lcps.tolist(), left_bytes.tolist())
    for rank, (next_lcp, duplicate_lcp, left_byte) in enumerate(suffixes):
        if duplicate_lcp > stack[-1][0]:
            stack.append((duplicate_lcp, rank, left_byte))
        first_rank = rank
        while len(stack) > 1 and stack[-1][0] >= next_lcp:
            length, first_rank, interval_left_byte = stack.pop()
            left_byte = left_byte if left_byte == interval_left_byte else _LEFT_DIVERSE
            if length > next_lcp and left_byte == _LEFT_DIVERSE:
                yield length, first_rank, rank
        if next_lcp:
            stack.append((next_lcp, first_rank, left_byte))
