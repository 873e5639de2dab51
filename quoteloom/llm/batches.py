"""Helpers for processing Arrow batches in size-bounded slices and working with ragged arrays."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` to slices of the `text` column, treating nulls as empty strings."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_texts(texts, slice_bytes):
                yield kernel(texts[row_slice])

    return arrow_udf(apply_kernel, result_type)(text_or_empty())


def slice_texts(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts into slices of about `slice_bytes`, counting each text as at least 128 bytes."""
    return slice_by_weight(
        np.maximum(pc.binary_length(texts).to_numpy(), 128), slice_bytes
    )


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield row slices totaling at most `max_weight`. A row over the limit gets its own slice."""
    cumulative_weights = counts_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_weights, cumulative_weights[start] + max_weight, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into two flat arrays: each element's range index and its value."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - counts_to_offsets(counts)[:-1])[range_indices],
    )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with identical keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix of two arrays."""
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets. Input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_to_lowercase_code_points(
    texts: pa.Array, char_predicate: np.ufunc
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points of `texts` and the offset of each text.

    Characters that fail `char_predicate` become 0, and each text is padded with a 0 at both ends.
    """
    lowercase_texts = pc.utf8_lower(texts).to_pylist()
    code_points = np.frombuffer(
        f" {'  '.join(lowercase_texts)} ".encode("utf-32-le"), np.uint32
    )
    lookup_table = np.arange(code_points.max() + 1, dtype=np.uint32)
    lookup_table[~char_predicate(lookup_table.view("U1"))] = 0
    return lookup_table.take(code_points), counts_to_offsets(
        [len(text) + 2 for text in lowercase_texts]
    )
