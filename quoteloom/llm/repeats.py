"""Exact substring deduplication with a distributed suffix array.

Every window of `min_length` bytes has a content-defined *anchor*, its minimizer: the substring of
a third of that length with the smallest hash. Adjacent windows that share an anchor form a
*context*. All occurrences of a window therefore lie in contexts with the same anchor, so each
anchor's partition of the suffix array can be built and scanned independently (`suffix_array`):

1. Shuffle the anchor and context hashes, and drop anchors that occur only once.
2. Count identical contexts, and read only the first occurrence from its document.
3. Scan each anchor's contexts for maximal repeats and all their occurrences.

No task holds more than `skew_threshold` distinct contexts of an anchor. Contexts of more frequent
anchors are exploded into individual windows, whose intervals are found by a shuffled aggregation.

Texts are treated as UTF-8 bytes and nulls as empty. Repeats never cross document boundaries. Rows
with a null `doc_id` are dropped, and duplicate ids are deduplicated by keeping the minimum text.
Other columns are ignored, and empty input returns no rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    last,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from quoteloom.llm.batches import (
    flatten_to_bytes,
    find_run_starts,
    text_or_empty,
    slice_texts,
)
from quoteloom.llm.repeat_widening import GROUP_KEYS, extend_to_maximal_repeats
from quoteloom.llm.suffix_array import (
    Occurrences,
    find_maximal_repeats,
    hash_substrings,
)
from quoteloom.operators.totals import aggregate_for_skew_join
from quoteloom.session import checkpointed, using_settings

MIN_LENGTH = 100
# About a million suffixes, which take roughly 100 MB to sort.
SKEW_THRESHOLD = 1 << 15

_CONTEXT_KEYS = ["anchor", "context"]
_OCCURRENCE_SCHEMA = (
    "anchor long, context long, doc_id long, start int, size int, run int"
)
_REPEAT_SCHEMA = "struct<offset: int, length: int, first_doc: long, first_start: int, occurrences: long>"
_SCAN_RESULT_SCHEMA = f"anchor long, context long, doc_id long, start int, repeats array<{_REPEAT_SCHEMA}>"
_BYTES_PER_SLICE = 1 << 23
_WINDOWS_PER_STEP = 1 << 15
_CONTEXTS_PER_SCAN = 1024


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, skew_threshold: int = SKEW_THRESHOLD
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also occurs earlier.

    Occurrences are ordered by document id, then start offset, and may overlap. Returns one row per
    document with `doc_id`, `n_bytes`, the merged `removed` spans as half-open (`start`, `end`)
    intervals, and the `kept` bytes, which may start or end inside a multi-byte character.
    """
    texts = _texts_by_id(docs)
    occurrences, scan_results = _scan_for_repeats(texts, min_length, skew_threshold)
    spans = _find_first_occurrence_spans(scan_results).union(
        _find_duplicate_context_spans(occurrences, scan_results, min_length)
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        flatten(collect_list("spans")).alias("spans")
    )
    return texts.join(spans_by_doc, "doc_id", "left").mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary",
    )


def find_repeat_groups(
    docs: DataFrame, min_length: int = MIN_LENGTH, skew_threshold: int = SKEW_THRESHOLD
) -> DataFrame:
    """Find maximal repeats of at least `min_length` bytes.

    Returns one row per occurrence (`doc_id`, `start`). A group is keyed by its earliest occurrence
    (`first_doc`, `first_start`) and its `length`, and lists all its `occurrences`; extending it by
    a byte on either side would lose one of them. Repeats from adjacent contexts are merged when
    their occurrences line up, and then extended.

    Every repeated substring of `min_length` bytes lies in a group with exactly its occurrences. A
    repeat may be omitted only if all such substrings in it also occur elsewhere: near duplicates
    produce quadratically many of those, and the more frequent groups cover them.
    """
    texts = _texts_by_id(docs)
    occurrences, scan_results = _scan_for_repeats(texts, min_length, skew_threshold)
    stride = col("size") - min_length + 1
    starts = sequence("start", col("start") + (col("run") - 1) * stride, stride)
    members = checkpointed(
        occurrences.select(*_CONTEXT_KEYS, "doc_id", explode(starts).alias("start"))
        .join(scan_results.select(*_CONTEXT_KEYS, inline("repeats")), _CONTEXT_KEYS)
        .withColumn("start", col("start") + col("offset"))
        .drop(*_CONTEXT_KEYS, "offset")
    )
    layout_hash = bit_xor(xxhash64("doc_id", col("start") - col("first_start")))
    layout_window = Window.partitionBy("first_doc", "layout").orderBy(
        "first_start", "length"
    )
    end = col("first_start") + col("length")
    prev_max_end = F.max(end).over(
        layout_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    chain_start = when(
        col("first_start") > coalesce(prev_max_end, lit(-1)), struct(*GROUP_KEYS)
    )
    chains = (
        members.groupBy(*GROUP_KEYS)
        .agg(layout_hash.alias("layout"))
        .withColumn("opening", chain_start)
        .withColumn("opening", last("opening", ignorenulls=True).over(layout_window))
        .groupBy("opening")
        .agg(F.max(end).alias("end"))
        .select("opening.*", "end")
    )
    merged_members = (
        members.join(chains, GROUP_KEYS)
        .withColumn("length", col("end") - col("first_start"))
        .select(*GROUP_KEYS, "occurrences", "doc_id", "start")
    )
    return extend_to_maximal_repeats(merged_members, texts)


def _texts_by_id(docs: DataFrame) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    texts = texts.filter(col("doc_id").isNotNull())
    # Check for duplicate ids first, to avoid shuffling all the text when ids are unique.
    if texts.groupBy("doc_id").count().filter("count > 1").count():
        return _checkpoint_and_clean_shuffle(
            texts.groupBy("doc_id").agg(F.min("text").alias("text"))
        )
    return texts


def _checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and delete its shuffle files so they do not accumulate across steps."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with using_settings(df.sparkSession, cleanup_conf):
        return checkpointed(df)


def _scan_for_repeats(
    texts: DataFrame, min_length: int, skew_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Scan the contexts whose anchor occurs more than once.

    Returns all their occurrences, and each context's first occurrence with its repeats.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    all_occurrences = texts.mapInArrow(
        partial(_emit_context_occurrences, min_length=min_length),
        f"{_OCCURRENCE_SCHEMA}, repeated boolean, salt long",
    )
    has_duplicate_anchor = count("*").over(Window.partitionBy("anchor", "salt")) > 1
    occurrences = _checkpoint_and_clean_shuffle(
        all_occurrences.withColumn("repeated", col("repeated") | has_duplicate_anchor)
        .filter("repeated")
        .drop("repeated", "salt")
    )
    contexts = _checkpoint_and_clean_shuffle(_deduplicate_contexts(texts, occurrences))
    skewed_anchors = checkpointed(
        contexts.groupBy("anchor").count().filter(col("count") > skew_threshold)
    )
    scan_results = (
        contexts.join(skewed_anchors, "anchor", "left_anti")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_scan_anchors, min_length=min_length), _SCAN_RESULT_SCHEMA)
        .union(
            _find_repeated_windows(
                contexts.join(skewed_anchors, "anchor", "left_semi"), min_length
            )
        )
    )
    return occurrences, _checkpoint_and_clean_shuffle(scan_results)


def _emit_context_occurrences(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per `run` of consecutive identical contexts, as found in periodic text.

    When an anchor is `repeated` within a slice, one unsalted row is enough to match it in other
    slices. The remaining rows get a `salt`, which spreads a hot anchor across all tasks.
    """
    for batch in batches:
        for rows in slice_texts(batch["text"], _BYTES_PER_SLICE):
            data, offsets = flatten_to_bytes(batch["text"][rows])
            if np.diff(offsets).max() < min_length:
                continue
            row, start, end, anchor = _find_contexts(data, offsets, min_length)
            context_texts = map(
                data.tobytes().__getitem__, map(slice, start.tolist(), end.tolist())
            )
            context_hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, context_texts), np.uint64, len(start)
            )
            run_starts = find_run_starts(row, context_hashes)
            run_lengths = np.diff(run_starts, append=len(row))
            row = row[run_starts]
            start = start[run_starts]
            end = end[run_starts]
            anchor = anchor[run_starts]
            _, first_idx, anchor_idx = np.unique(
                anchor, return_index=True, return_inverse=True
            )
            doc_id = batch["doc_id"][rows].to_numpy()[row]
            salt = doc_id.copy()
            salt[first_idx] = 0
            yield pa.record_batch(
                {
                    "anchor": anchor.view(np.int64),
                    "context": context_hashes[run_starts].view(np.int64),
                    "doc_id": doc_id,
                    "start": (start - offsets[row]).astype(np.int32),
                    "size": (end - start).astype(np.int32),
                    "run": run_lengths.astype(np.int32),
                    "repeated": np.bincount(anchor_idx, run_lengths)[anchor_idx] > 1,
                    "salt": salt,
                }
            )


def _find_contexts(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> list[np.ndarray]:
    """Return the text index, start, end and anchor of every context in the concatenated texts."""
    anchor_length = max(1, min_length // 3)
    change_points = []
    anchors = []
    prev_anchor_pos = -1
    for chunk_start in range(0, len(data) - min_length + 1, _WINDOWS_PER_STEP):
        chunk = data[chunk_start : chunk_start + _WINDOWS_PER_STEP + min_length - 1]
        hashes = hash_substrings(chunk, anchor_length)
        anchor_pos = _sliding_argmin(hashes, min_length - anchor_length + 1)
        change_idx = np.flatnonzero(
            np.diff(anchor_pos, prepend=prev_anchor_pos - chunk_start)
        )
        change_points.append(change_idx + chunk_start)
        anchors.append(hashes[anchor_pos[change_idx]])
        prev_anchor_pos = anchor_pos[-1] + chunk_start
    change_points = np.concatenate(change_points)
    splits = np.sort(np.concatenate([change_points, offsets]))
    start = splits[:-1][splits[:-1] < splits[1:]]
    next_start = splits[1:][splits[:-1] < splits[1:]]
    row = np.searchsorted(offsets, start, "right") - 1
    end = np.minimum(next_start + min_length - 1, offsets[row + 1])
    anchor = np.concatenate(anchors)[np.searchsorted(change_points, start, "right") - 1]
    return [values[end - start >= min_length] for values in (row, start, end, anchor)]


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the first argmin of each window of `width` hashes, comparing the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).view(np.int64)


def _deduplicate_contexts(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return one row per context with its first occurrence, number of `copies` and `text`."""
    first_occurrence = F.min(struct("doc_id", "start", "size"))
    context_struct = struct("first.start", "first.size", *_CONTEXT_KEYS, "copies")
    contexts_by_doc = (
        occurrences.groupBy(*_CONTEXT_KEYS)
        .agg(first_occurrence.alias("first"), F.sum("run").alias("copies"))
        .groupBy(col("first.doc_id").alias("doc_id"))
        .agg(sort_array(collect_list(context_struct)).alias("wanted"))
    )
    return texts.join(contexts_by_doc, "doc_id").mapInArrow(
        _extract_context_texts,
        "start int, size int, anchor long, context long, copies long, doc_id long, text binary",
    )


def _extract_context_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for rows in slice_texts(input_batch["text"], _BYTES_PER_SLICE):
            batch = input_batch[rows]
            data, offsets = flatten_to_bytes(batch["text"])
            row = np.repeat(np.arange(len(batch)), batch["wanted"].value_lengths())
            contexts = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            start = offsets[row] + contexts["start"].to_numpy()
            spans = map(
                slice, start.tolist(), (start + contexts["size"].to_numpy()).tolist()
            )
            context_texts = pa.array(
                map(data.tobytes().__getitem__, spans), pa.binary()
            )
            contexts = contexts.append_column("doc_id", batch["doc_id"].take(row))
            yield contexts.append_column("text", context_texts)


def _scan_anchors(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for contexts in _rebatch_by_anchor(batches):
        for occurrences in find_maximal_repeats(
            contexts["text"], contexts["copies"].to_numpy(), min_length
        ):
            yield _group_repeats_by_context(contexts, occurrences)


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows already sorted by anchor into small batches that never split an anchor."""
    pending = []
    for batch in batches:
        for chunk_start in range(0, len(batch), _CONTEXTS_PER_SCAN):
            chunk = batch.slice(chunk_start, _CONTEXTS_PER_SCAN)
            if last_run_start := find_run_starts(chunk["anchor"].to_numpy())[-1]:
                yield pa.concat_batches([*pending, chunk[:last_run_start]])
                pending = []
            pending.append(chunk[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)


def _group_repeats_by_context(
    contexts: pa.RecordBatch, occurrences: Occurrences
) -> pa.RecordBatch:
    doc_id = contexts["doc_id"].to_numpy()[occurrences.text]
    start = contexts["start"].to_numpy()[occurrences.text] + occurrences.offset
    group_starts = find_run_starts(occurrences.repeat)
    first_idx = np.lexsort((start, doc_id, occurrences.repeat))[group_starts][
        occurrences.repeat
    ]
    counts = np.add.reduceat(
        contexts["copies"].to_numpy()[occurrences.text], group_starts
    )
    order = np.argsort(occurrences.text, kind="stable")
    repeats = pa.record_batch(
        {
            "offset": occurrences.offset.astype(np.int32),
            "length": occurrences.length.astype(np.int32),
            "first_doc": doc_id[first_idx],
            "first_start": start[first_idx].astype(np.int32),
            "occurrences": counts[occurrences.repeat],
        }
    ).take(order)
    run_starts = find_run_starts(occurrences.text[order])
    repeat_lists = pa.ListArray.from_arrays(
        np.append(run_starts, len(order)), repeats.to_struct_array()
    )
    matched_contexts = contexts.select([*_CONTEXT_KEYS, "doc_id", "start"]).take(
        occurrences.text[order[run_starts]]
    )
    return matched_contexts.append_column("repeats", repeat_lists)


def _find_repeated_windows(contexts: DataFrame, min_length: int) -> DataFrame:
    """Group identical windows, which is equivalent to scanning each window as its own context."""
    offset = col("offset")
    windows = (
        contexts.withColumn(
            "offset", explode(sequence(lit(0), col("size") - min_length))
        )
        .withColumn("window", xxhash64(substring("text", offset + 1, min_length)))
        .drop("text")
    )
    position = struct(
        col("doc_id").alias("first_doc"), (col("start") + offset).alias("first_start")
    )
    aggregates = F.min(position).alias("first"), F.sum("copies").alias("occurrences")
    groups = aggregate_for_skew_join(windows, ["anchor", "window"], *aggregates).filter(
        "occurrences > 1"
    )
    repeat = struct(offset, lit(min_length).alias("length"), "first.*", "occurrences")
    return windows.join(groups, ["anchor", "window"]).select(
        *_CONTEXT_KEYS, "doc_id", "start", array(repeat).alias("repeats")
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _find_first_occurrence_spans(scan_results: DataFrame) -> DataFrame:
    """Return the spans in each context's first occurrence whose repeat also occurs earlier."""

    def repeat_start(repeat: Column) -> Column:
        return col("start") + repeat["offset"]

    duplicates = F.filter(
        "repeats",
        lambda r: (r["first_doc"] != col("doc_id"))
        | (r["first_start"] != repeat_start(r)),
    )
    spans = transform(
        duplicates, lambda r: _span(repeat_start(r), repeat_start(r) + r["length"])
    )
    return scan_results.select("doc_id", spans.alias("spans")).filter(size("spans") > 0)


def _find_duplicate_context_spans(
    occurrences: DataFrame, scan_results: DataFrame, min_length: int
) -> DataFrame:
    """Return the spans of each context's later occurrences, where the whole context is a repeat."""
    prefix_repeats = F.filter("repeats", lambda repeat: repeat["offset"] == 0)
    first_occurrences = scan_results.select(
        *_CONTEXT_KEYS,
        struct("doc_id", "start").alias("first"),
        size(prefix_repeats).alias("leading"),
    ).filter("leading > 0")
    stride = col("size") - min_length + 1
    is_first = struct("doc_id", "start") == col("first")
    span = _span(
        col("start") + when(is_first, stride).otherwise(0),
        col("start") + (col("run") - 1) * stride + col("size"),
    )
    duplicates = occurrences.join(first_occurrences, _CONTEXT_KEYS).filter(
        ~is_first | (col("run") > 1)
    )
    return duplicates.select("doc_id", array(span).alias("spans"))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for rows in slice_texts(input_batch["text"], _BYTES_PER_SLICE):
            batch = input_batch[rows]
            data, offsets = flatten_to_bytes(batch["text"])
            row, start, end = _merge_spans(batch["spans"])
            boundaries = np.column_stack([start, end]).ravel() + np.repeat(
                offsets[row], 2
            )
            segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
            kept_bytes = data[
                np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
            ]
            span_offsets = np.searchsorted(row, np.arange(len(offsets)))
            kept_offsets = (
                offsets - np.append(0, np.cumsum(end - start))[span_offsets]
            ).astype(np.int32)
            buffers = [None, pa.py_buffer(kept_offsets), pa.py_buffer(kept_bytes)]
            removed_spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": np.diff(offsets),
                    "removed": pa.ListArray.from_arrays(span_offsets, removed_spans),
                    "kept": pa.Array.from_buffers(pa.binary(), len(batch), buffers),
                }
            )


def _merge_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's overlapping or adjacent spans into sorted (row, start, end) arrays."""
    row = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0))
    start, end = (
        np.sort(row << 32 | boundary.to_numpy())
        for boundary in spans.flatten().flatten()
    )
    is_new_span = np.ones(len(row), bool)
    is_new_span[1:] = start[1:] > end[:-1]
    return (
        row[is_new_span],
        start[is_new_span].astype(np.int32),
        end[np.roll(is_new_span, -1)].astype(np.int32),
    )
