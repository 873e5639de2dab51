"""Detect benchmark contamination in training documents.

Each document is split into overlapping passages, which are used to query a BM25 index of the
benchmark items (see `bm25`). Items that are not guaranteed to fit in one passage are indexed as
multiple entries. BM25 ignores word order, so each candidate item is then verified by measuring how
much of its question and of its answer is covered by word n-grams from the matching passages.

Words are case-insensitive alphanumeric runs. The documents are never shuffled.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from quoteloom.llm.batches import (
    flatten_to_lowercase_code_points,
    map_texts,
    expand_ranges,
    text_or_empty,
)
from quoteloom.llm.bm25 import BlockMaxIndex, build_postings
from quoteloom.session import checkpointed, broadcast_value

# An index of this many words takes about 80 MB.
WORDS_PER_INDEX = 1_000_000

_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "bm25": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)
_LEAKS_SCHEMA = "array<struct<item_id:long, bm25:double, question_overlap:double, answer_overlap:double>>"
_WORD_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for leak detection.

    Passages are sliding windows of 2 * `entry_words` words with a stride of `entry_words`. A
    passage retrieves entries with a normalized BM25 score of at least `min_bm25`. An item has
    leaked if shared n-grams of `gram_words` words cover at least `min_overlap` of both its question
    and its answer, or of just one of them if at least `min_words` of its words are covered.
    """

    entry_words: int = 64
    min_bm25: float = 0.4
    gram_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 10


def to_completion_items(benchmark_df: DataFrame) -> DataFrame:
    """Split each item's `text` into a `question` and an `answer` (the last quarter of its words)."""
    words = regexp_extract_all(text_or_empty(), lit(r"\S+"), 0)
    question_len = ceil(size(words) * 0.75).cast("int")
    return benchmark_df.select(
        "item_id",
        array_join(F.slice(words, 1, question_len), " ").alias("question"),
        array_join(F.slice(words, question_len + 1, size(words)), " ").alias("answer"),
    )


def with_leaks(
    docs_df: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    words_per_index: int = WORDS_PER_INDEX,
) -> DataFrame:
    """Add a `leaks` column listing the items (`item_id`, `question`, `answer`) found in each text.

    Leaks are sorted by ID and hold the `item_id`, highest `bm25` score, `question_overlap` and
    `answer_overlap`. Null or empty text has no leaks. A question or answer with no words has a null
    overlap and is not required to match. Items are deduplicated, and those with no words are
    ignored. All document rows are kept, including duplicates. An existing `leaks` is overwritten.

    Only about `words_per_index` words are broadcast at a time. Larger benchmarks take multiple
    passes over the documents and give the same result. An empty benchmark produces no leaks.
    """
    items = _tokenize_items(items)
    word_count = items.select(F.sum(size("words"))).first()[0] or 0
    num_shards = -(-word_count // words_per_index)
    docs_df = docs_df.withColumn("leaks", array().cast(_LEAKS_SCHEMA))
    indexed_df = checkpointed(_with_postings(items, criteria.entry_words))
    for shard_id in range(num_shards):
        shard = indexed_df.filter(pmod("item", lit(num_shards)) == shard_id).toArrow()
        if len(shard):
            docs_df = checkpointed(docs_df) if shard_id else docs_df
            shard_leaks = _detect_leaks(docs_df, _Detector(shard, criteria))
            docs_df = docs_df.withColumn(
                "leaks", sort_array(concat("leaks", shard_leaks))
            )
    return docs_df


def drop_contaminated(
    docs_df: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop documents that leak any benchmark item, preserving the input columns."""
    nested_df = docs_df.select("text", struct("*").alias("row"))
    return (
        with_leaks(nested_df, items, criteria)
        .filter(size("leaks") == 0)
        .select("row.*")
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and the offsets of each text within it."""
    code_points, offsets = flatten_to_lowercase_code_points(texts, np.strings.isalnum)
    starts = np.flatnonzero((code_points[1:] != 0) & (code_points[:-1] == 0)) + 1
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros_like(offsets)
    _, char_positions = expand_ranges(
        np.zeros_like(starts), np.diff(starts, append=len(code_points))
    )
    powers = np.cumprod(np.full(char_positions.max() + 1, _WORD_HASH_BASE, np.uint64))
    hashes = np.add.reduceat(
        code_points[starts[0] :] * powers[char_positions], starts - starts[0]
    )
    return hashes.view(np.int64), np.searchsorted(starts, offsets)


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Return distinct items with an `item` key, hashed `words` and question word count (`asked`)."""

    def tokenize(texts: pa.Array) -> pa.Array:
        hashes, offsets = hash_words(texts)
        return pa.ListArray.from_arrays(offsets, hashes)

    items = items.select(col("item_id").cast("long"), "question", "answer")
    for col_name in ("question", "answer"):
        items = items.withColumn("text", col(col_name).cast("string"))
        items = items.withColumn(col_name, map_texts(tokenize, "array<long>"))
    items = items.select(
        "item_id",
        size("question").alias("asked"),
        concat("question", "answer").alias("words"),
    )
    return checkpointed(items.distinct().withColumn("item", xxhash64(*items.columns)))


def _with_postings(items: DataFrame, entry_words: int) -> DataFrame:
    """Add `postings`. A long item's last entry overlaps the previous one to stay full length."""
    word_count = size("words")
    starts = sequence(lit(0), word_count - 1, lit(entry_words))
    clamped_start = greatest(least("start", word_count - entry_words), lit(0))
    entries_df = (
        items.filter(word_count > 0)
        .select("item", "words", posexplode(starts).alias("part", "start"))
        .select(
            struct("item", "part").alias("entry"),
            F.slice("words", clamped_start + 1, entry_words).alias("terms"),
        )
    )
    postings_df = (
        build_postings(entries_df)
        .groupBy(col("entry.item").alias("item"))
        .agg(collect_list(struct("entry.part", "term", "weight")).alias("postings"))
    )
    return items.join(postings_df, "item")


def _detect_leaks(docs_df: DataFrame, detector: "_Detector") -> Column:
    broadcast_detector = broadcast_value(docs_df.sparkSession, detector)
    return map_texts(lambda texts: broadcast_detector.value.leaks(texts), _LEAKS_SCHEMA)


class _Detector:
    """BM25 index over a shard of items, plus the item words needed to verify candidates."""

    def __init__(self, items: pa.Table, criteria: LeakCriteria):
        postings = items["postings"].combine_chunks()
        parts, terms, weights = (
            field.to_numpy() for field in postings.flatten().flatten()
        )
        item_indices = postings.value_parent_indices().to_numpy()
        entry_keys, entry_ids = np.unique(
            item_indices << 32 | parts, return_inverse=True
        )
        self._index = BlockMaxIndex(entry_ids, terms, weights, criteria.min_bm25)
        self._item_of_entry = entry_keys >> 32
        self._items = items.select(["item_id", "asked", "words"]).combine_chunks()
        self._criteria = criteria

    def leaks(self, texts: pa.Array) -> pa.Array:
        words, offsets = hash_words(texts)
        stride = self._criteria.entry_words
        lengths = np.diff(offsets)
        row_indices, window_indices = expand_ranges(
            np.zeros_like(lengths), np.maximum((lengths - 1) // stride, 1)
        )
        starts = offsets[row_indices] + window_indices * stride
        stops = np.minimum(starts + 2 * stride, offsets[row_indices + 1])
        candidates = defaultdict(dict)
        for passage_idx, entry_id, score in self._index.search(words, starts, stops):
            scores = candidates[row_indices[passage_idx], self._item_of_entry[entry_id]]
            scores[passage_idx] = max(score, scores.get(passage_idx, 0))
        leaks_by_row = [[] for _ in range(len(texts))]
        for (row_idx, item_idx), scores in candidates.items():
            passages = [
                words[starts[passage_idx] : stops[passage_idx]]
                for passage_idx in scores
            ]
            if leak := self._verified(
                self._items.slice(item_idx, 1).to_pylist()[0], passages
            ):
                leaks_by_row[row_idx].append(
                    leak | {"bm25": round(max(scores.values()), 6)}
                )
        return pa.array(leaks_by_row, pa.list_(_LEAK_ARROW_TYPE))

    def _verified(self, item: dict, passages: list[np.ndarray]) -> dict | None:
        criteria, words = self._criteria, item["words"]
        ngram_size = min(criteria.gram_words, len(words))
        ngrams = _build_ngrams(words, ngram_size)
        unmatched = set(ngrams)
        for passage in passages:
            unmatched.difference_update(_build_ngrams(passage.tolist(), ngram_size))
        is_covered = (
            np.convolve(
                [ngram not in unmatched for ngram in ngrams], np.ones(ngram_size)
            )
            > 0
        )
        masks = np.split(is_covered, [item["asked"]])
        overlaps = [mask.mean() if len(mask) else None for mask in masks]
        meets_overlap = [
            overlap is None or overlap >= criteria.min_overlap for overlap in overlaps
        ]
        has_long_match = any(
            ok and mask.sum() >= criteria.min_words
            for ok, mask in zip(meets_overlap, masks)
        )
        if not (all(meets_overlap) or has_long_match):
            return None
        question_overlap, answer_overlap = overlaps
        return {
            "item_id": item["item_id"],
            "question_overlap": question_overlap,
            "answer_overlap": answer_overlap,
        }


def _build_ngrams(words: list[int], ngram_size: int) -> list[tuple[int, ...]]:
    return list(zip(*(words[offset:] for offset in range(ngram_size))))
