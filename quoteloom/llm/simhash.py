"""Cluster near duplicates by SimHash, joining on single-wildcard variants of fingerprint segments.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, at least one
segment differs in at most one bit. Two such segments are equal, or become equal once that bit is
replaced by a wildcard. Candidates therefore come from an equi-join on the variants of all distinct
segments. A variant belongs to at most two segments, so the join has no hot keys.

The fingerprints that share a segment, or either of two matched segments, form a *bucket* (the
`cell` column). One task verifies a bucket's Hamming distances and emits a spanning forest instead
of all pairs. A bucket with more than `max_bucket_size` fingerprints is first split on its
remaining bits, without losing any near-duplicate pair.

Both sides of every join grow with the corpus, and take far more space as a hash table than the
file sizes Spark bases its estimates on. All joins are therefore sort-merge, never broadcast.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from quoteloom.llm.batches import (
    slice_by_weight,
    map_texts,
    counts_to_offsets,
    expand_ranges,
)
from quoteloom.operators.components import label_components, find_representatives
from quoteloom.operators.totals import aggregate_for_skew_join
from quoteloom.session import checkpointed

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
CELL_SIZE = 4096

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_PAIRS_PER_STEP = 1 << 20


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of `text` as a long.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is 1 if it is set in the XXH64
    of more than half the shingles, duplicates included. A text with too few words is treated as
    one shingle; a null text or one without words hashes to 0.
    """

    def hash_texts(texts: pa.Array) -> pa.Array:
        bits = [
            _compute_simhash_bits(text, shingle_words)
            for text in texts.cast("binary").to_pylist()
        ]
        return pa.array(np.packbits(bits, axis=1).view(np.int64).ravel())

    return map_texts(hash_texts, "long")


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = CELL_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs`.

    `component_id` is the smallest id reachable through fingerprints at most `max_distance` bits
    apart. Texts without words form a cluster like any other. Rows with a null or duplicate id are
    clustered by their own texts; a cluster with only null ids has a null `component_id`. Other
    columns are ignored, and empty input returns no rows.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint(shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(
        checkpointed(fingerprints), max_distance, max_bucket_size
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns.

    Rows with a null id are dropped. For duplicate ids, at most the row with the minimum text is kept.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance)
    representatives = clusters.filter(col("doc_id") == col("component_id"))
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return (
        docs.select("doc_id", struct("*").alias("row"))
        .join(representatives.hint("merge"), "doc_id", "left_semi")
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .select("row.*")
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = CELL_SIZE,
) -> DataFrame:
    """Cluster a materialized table of `doc_id` and `fingerprint`; see `cluster_near_duplicates`."""
    if not 0 <= max_distance < _FINGERPRINT_BITS or max_bucket_size < 2:
        raise ValueError("max_distance must be from 0 to 63, and cell_size at least 2")
    distinct = checkpointed(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    )
    candidates = _build_candidate_buckets(distinct, max_distance, max_bucket_size)
    buckets = _split_oversized_buckets(candidates, max_distance, max_bucket_size)
    edges = buckets.mapInArrow(
        partial(_find_spanning_edges, max_distance=max_distance), "a long, b long"
    )
    representatives = find_representatives(edges).toDF("fingerprint", "into")
    connected = distinct.join(representatives.hint("merge"), "fingerprint")
    component_ids = aggregate_for_skew_join(
        connected, ["into"], F.min("least").alias("leader")
    )
    labelled = connected.join(component_ids.hint("merge"), "into").drop("least")
    clusters = distinct.join(labelled.hint("merge"), "fingerprint", "left")
    clusters = clusters.select(
        "fingerprint", coalesce("leader", "least").alias("component_id")
    )
    # With both sides materialized, Spark can split a skewed fingerprint across many tasks.
    members = fingerprints.join(checkpointed(clusters).hint("merge"), "fingerprint")
    return members.select("doc_id", "fingerprint", "component_id")


def _compute_simhash_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
    )
    hash_bytes = np.fromiter(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for chunk_start in range(0, len(hash_bytes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hash_bytes[chunk_start : chunk_start + _SHINGLES_PER_BATCH]
        ).reshape(-1, _FINGERPRINT_BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
    return 2 * bit_counts > len(hash_bytes)


def _bit_masks(bit_ranges: list[range]) -> Column:
    """Return an array of long bitmasks, one per range of bits."""
    masks = np.array([sum(1 << bit for bit in bits) for bits in bit_ranges], np.uint64)
    return lit(masks.view(np.int64))


def _single_bit_masks() -> Column:
    return _bit_masks([range(bit, bit + 1) for bit in range(_FINGERPRINT_BITS)])


def _build_candidate_buckets(
    distinct: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return rows with a bucket id (`cell`), its `size`, `free` bitmask and a chunk of `members`."""
    n_segments = max_distance // 2 + 1
    masks = _bit_masks(
        [
            range(
                n * _FINGERPRINT_BITS // n_segments,
                (n + 1) * _FINGERPRINT_BITS // n_segments,
            )
            for n in range(n_segments)
        ]
    )
    segment_keys = ["mask", "value"]
    fingerprint_segments = distinct.select(
        "fingerprint", explode(masks).alias("mask")
    ).withColumn("value", col("fingerprint").bitwiseAND(col("mask")))
    segments = checkpointed(
        fingerprint_segments.groupBy(*segment_keys).agg(count("*").alias("holders"))
    )
    exact_match_buckets = segments.filter("holders > 1").select(
        *segment_keys,
        "holders",
        xxhash64(*segment_keys).alias("cell"),
        col("holders").alias("size"),
    )
    buckets = exact_match_buckets.unionByName(_build_neighbour_buckets(segments))
    # The list is bounded: a segment has at most one bucket per bit, plus its exact-match bucket.
    bucket_list = collect_list(struct("cell", "size")).alias("cells")
    buckets = aggregate_for_skew_join(
        buckets, segment_keys, F.max("holders").alias("holders"), bucket_list
    )
    salt = pmod(xxhash64("fingerprint"), ceil(col("holders") / max_bucket_size))
    return (
        fingerprint_segments.join(buckets.hint("merge"), segment_keys)
        .groupBy(struct(*segment_keys, salt).alias("bundle"))
        .agg(
            first("cells").alias("cells"), collect_list("fingerprint").alias("members")
        )
        .select(inline("cells"), bitwise_not("bundle.mask").alias("free"), "members")
    )


def _build_neighbour_buckets(segments: DataFrame) -> DataFrame:
    """Join single-wildcard variants to build a bucket for each pair of segments one bit apart."""
    value = col("value")
    wildcard = col("wildcard")
    variants = (
        segments.withColumn("wildcard", explode(_single_bit_masks()))
        .filter(wildcard.bitwiseAND(col("mask")) != 0)
        .withColumn("rest", value.bitwiseAND(bitwise_not(wildcard)))
    )
    join_keys = ["mask", "wildcard", "rest"]
    masked_value = col("rest")
    bit_unset = variants.filter(value == masked_value).select(
        *join_keys, col("holders").alias("with_0")
    )
    bit_set = variants.filter(value != masked_value).select(
        *join_keys, col("holders").alias("with_1")
    )
    segment_pair = array(
        struct(masked_value.alias("value"), col("with_0").alias("holders")),
        struct(
            masked_value.bitwiseOR(wildcard).alias("value"),
            col("with_1").alias("holders"),
        ),
    )
    size = col("with_0") + col("with_1")
    # Spark estimates the variants' size from the unexploded segments and would broadcast them.
    return bit_unset.join(bit_set.hint("merge"), join_keys).select(
        "mask",
        inline(segment_pair),
        xxhash64(*join_keys).alias("cell"),
        size.alias("size"),
    )


def _split_oversized_buckets(
    buckets: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Split oversized buckets until none remain, and return the `members` of each bucket."""
    levels = [checkpointed(buckets)]
    while (oversized := levels[-1].filter(col("size") > max_bucket_size)).count():
        levels.append(checkpointed(_split_buckets(oversized, max_distance)))
    return (
        reduce(DataFrame.unionByName, levels)
        .filter(col("size") <= max_bucket_size)
        .groupBy("cell")
        .agg(flatten(collect_list("members")).alias("members"))
    )


def _split_buckets(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Split each bucket by assigning its free bits round-robin to `max_distance` + 1 parts.

    A near-duplicate pair matches exactly on at least one part. A bucket with too few free bits to
    split is treated as small, regardless of `max_bucket_size`.
    """
    free_mask = col("free")
    n_parts = max_distance + 1
    free_bits = F.filter(
        _single_bit_masks(), lambda bit: bit.bitwiseAND(free_mask) != 0
    )

    def build_part_mask(part_idx: int) -> Column:
        part_bits = F.filter(
            free_bits, lambda _, position: position % n_parts == part_idx
        )
        return aggregate(
            part_bits, lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    members = (
        buckets.withColumn(
            "part", explode(array(*map(build_part_mask, range(n_parts))))
        )
        .withColumn("member", explode("members"))
        .select(
            xxhash64("cell", "part", col("member").bitwiseAND(col("part"))).alias(
                "cell"
            ),
            free_mask.bitwiseXOR(col("part")).alias("free"),
            array("member").alias("members"),
        )
    )
    sizes = aggregate_for_skew_join(members, ["cell"], count("*").alias("size")).filter(
        "size > 1"
    )
    size = when(bit_count(free_mask) >= n_parts, col("size")).otherwise(0)
    return members.join(sizes.hint("merge"), "cell").withColumn("size", size)


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify distances within buckets and link each fingerprint to its component's minimum."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for buckets in slice_by_weight(sizes, _PAIRS_PER_STEP):
            members = batch["members"][buckets].flatten().to_numpy()
            fingerprints, node_ids = np.unique(members, return_inverse=True)
            positions = np.arange(len(members))
            labels = np.arange(len(fingerprints))
            pair_counts = (
                np.repeat(counts_to_offsets(sizes[buckets])[1:], sizes[buckets])
                - positions
                - 1
            )
            for rows in slice_by_weight(pair_counts, _PAIRS_PER_STEP):
                a, b = expand_ranges(positions[rows] + 1, pair_counts[rows])
                differing_bits = (members[rows][a] ^ members[b]).view(np.uint64)
                is_match = np.bitwise_count(differing_bits) <= max_distance
                a = labels[node_ids[rows][a[is_match]]]
                b = labels[node_ids[b[is_match]]]
                labels = label_components(len(fingerprints), a, b)[labels]
            is_non_root = labels != np.arange(len(fingerprints))
            yield pa.record_batch(
                {"a": fingerprints[is_non_root], "b": fingerprints[labels[is_non_root]]}
            )
