"""Extend groups of equal substrings until their occurrences differ on both sides.

The extension length is found one digit at a time, most significant first. Each pass hashes a few
blocks on either side of every occurrence, extends the group by the blocks that match across all
occurrences, and continues with a smaller block size. The comparison uses partial aggregation, so
no task has to collect a whole group, however many occurrences it has.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    coalesce,
    col,
    collect_list,
    lit,
    struct,
)

from quoteloom.llm.batches import flatten_to_bytes, slice_texts
from quoteloom.operators.totals import aggregate_for_skew_join
from quoteloom.session import checkpointed

GROUP_KEYS = ["first_doc", "first_start", "length"]

_DIGIT_BITS = 4
_BLOCKS_PER_SIDE = (1 << _DIGIT_BITS) - 1
_MEMBERS_PER_STEP = 1 << 12
_BLOCK_SCHEMA = "first_doc long, first_start int, length int, occurrences long, block int, digest long"


def extend_to_maximal_repeats(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Extend each group to a maximal repeat, merging groups that extend to the same substring.

    `members` has one row (`doc_id`, `start`) for each of the `occurrences` of a group, identified
    by `GROUP_KEYS`. `texts` holds the binary `text` of each `doc_id`.
    """
    members = checkpointed(members)
    extendable_groups = checkpointed(
        _count_matching_blocks(members, texts, size=1, count=1).select(*GROUP_KEYS)
    )
    active_members = members.join(extendable_groups, GROUP_KEYS, "left_semi")
    texts = checkpointed(texts.join(active_members, "doc_id", "left_semi"))
    max_text_length = texts.select(F.max(F.length("text"))).first()[0] or 0
    for shift in reversed(range(0, max_text_length.bit_length(), _DIGIT_BITS)):
        active_members = checkpointed(_extend_groups(active_members, texts, 1 << shift))
    return members.join(extendable_groups, GROUP_KEYS, "left_anti").unionByName(
        active_members
    )


def _extend_groups(members: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    left, right = (coalesce(side, lit(0)) * size for side in ("left", "right"))
    return (
        members.join(
            _count_matching_blocks(members, texts, size, _BLOCKS_PER_SIDE),
            GROUP_KEYS,
            "left",
        )
        .withColumns({name: col(name) - left for name in ("first_start", "start")})
        .withColumn("length", col("length") + left + right)
        .drop("left", "right")
        .distinct()
    )


def _count_matching_blocks(
    members: DataFrame, texts: DataFrame, size: int, count: int
) -> DataFrame:
    """Count the consecutive `left` and `right` blocks shared by a whole group, up to `count`."""

    def count_consecutive(direction: int) -> Column:
        shared_blocks = collect_list(col("block") * direction)
        return (
            array_min(array_except(lit(list(range(1, count + 2))), shared_blocks)) - 1
        )

    member_list = collect_list(struct(*GROUP_KEYS, "occurrences", "start")).alias(
        "members"
    )
    is_shared = (F.count("*") == F.max("occurrences")) & (
        F.min("digest") == F.max("digest")
    )
    blocks = (
        texts.join(members.groupBy("doc_id").agg(member_list), "doc_id")
        .mapInArrow(partial(_hash_blocks, size=size, count=count), _BLOCK_SCHEMA)
        .groupBy(*GROUP_KEYS, "block")
        .agg(is_shared.alias("shared"))
        .filter("shared")
    )
    return aggregate_for_skew_join(
        blocks,
        GROUP_KEYS,
        count_consecutive(-1).alias("left"),
        count_consecutive(1).alias("right"),
    )


def _hash_blocks(
    batches: Iterator[pa.RecordBatch], size: int, count: int
) -> Iterator[pa.RecordBatch]:
    """Hash the in-bounds blocks around each member, numbered outwards and negative on the left."""
    block_numbers = np.r_[-count:0, 1 : count + 1]
    for batch in (
        input_batch[rows]
        for input_batch in batches
        for rows in slice_texts(input_batch["text"])
    ):
        data, offsets = flatten_to_bytes(batch["text"])
        parent_rows = np.repeat(np.arange(len(batch)), batch["members"].value_lengths())
        members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
        for chunk_start in range(0, len(members), _MEMBERS_PER_STEP):
            chunk = members.slice(chunk_start, _MEMBERS_PER_STEP)
            row = parent_rows[chunk_start : chunk_start + len(chunk), None]
            start, length = (
                chunk[name].to_numpy()[:, None] for name in ("start", "length")
            )
            block_starts = (
                offsets[row]
                + start
                + block_numbers * size
                + (block_numbers > 0) * (length - size)
            )
            member_idx, block_idx = np.nonzero(
                (block_starts >= offsets[row])
                & (block_starts + size <= offsets[row + 1])
            )
            blocks = (
                data[pos : pos + size]
                for pos in block_starts[member_idx, block_idx].tolist()
            )
            digests = np.fromiter(
                map(xxhash.xxh3_64_intdigest, blocks), np.uint64, len(member_idx)
            )
            yield (
                chunk.drop_columns("start")
                .take(member_idx)
                .append_column("block", pa.array(block_numbers[block_idx], pa.int32()))
                .append_column("digest", pa.array(digests.view(np.int64)))
            )
