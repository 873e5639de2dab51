"""BM25 inverted index with threshold retrieval using block-max WAND.

WAND (Broder et al., 2003) keeps a cursor in each query term's posting list and skips to the first
entry whose score upper bound reaches the threshold. Block maxima (Ding and Suel, 2011) tighten that
bound. Blocks here are entry ID ranges shared by all terms (Dimopoulos, Nepomnyachiy and Suel,
2013), so they can be pruned for many queries at once and cursors only visit the remaining
candidates. Pruning never drops an entry that scores above the threshold.
"""

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, log1p, size

from quoteloom.llm.batches import (
    slice_by_weight,
    expand_ranges,
    find_run_starts,
    sorted_distinct,
)
from quoteloom.operators.totals import aggregate_for_skew_join

_ENTRIES_PER_BLOCK = 8
_BOUNDS_PER_STEP = 1 << 20
_SCORE_TOLERANCE = 1e-9


def build_postings(
    entries_df: DataFrame, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Build (`entry`, `term`, `weight`) postings from a DataFrame of `entry` and `terms`.

    Weights are BM25 term scores normalized by the entry's score against itself, so every query
    score is between 0 and 1 and a single threshold works for both short and long entries.
    """
    entry_count, avg_length = entries_df.select(count("*"), avg(size("terms"))).first()
    term_freq_df = (
        entries_df.select(
            "entry", size("terms").alias("size"), explode("terms").alias("term")
        )
        .groupBy("entry", "size", "term")
        .agg(count("*").alias("frequency"))
    )
    doc_freq_df = aggregate_for_skew_join(
        term_freq_df, ["term"], count("*").alias("holders")
    )
    idf = log1p((entry_count - col("holders") + 0.5) / (col("holders") + 0.5))
    length_norm = k1 * (1 - b + b * col("size") / (avg_length or 1))
    score = idf * col("frequency") * (k1 + 1) / (col("frequency") + length_norm)
    weight = score / F.sum(score).over(Window.partitionBy("entry"))
    return term_freq_df.join(doc_freq_df, "term").select(
        "entry", "term", weight.alias("weight")
    )


class BlockMaxIndex:
    """In-memory inverted index, sorted by term and entry ID, with a fixed score threshold."""

    def __init__(
        self,
        entry_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        threshold: float,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._threshold = threshold - _SCORE_TOLERANCE
        vocabulary, terms = np.unique(terms, return_inverse=True)
        self._vocabulary = pd.Index(vocabulary)
        order = np.lexsort((entry_ids, terms))
        self._entry = entry_ids[order]
        self._weight = weights[order]
        terms = terms[order]
        self._block_count = int(entry_ids.max(initial=0)) // _ENTRIES_PER_BLOCK + 1
        keys = terms * self._block_count + self._entry // _ENTRIES_PER_BLOCK
        starts = find_run_starts(keys)
        self._block_key = keys[starts]
        self._block_bounds = np.append(starts, len(keys))
        self._block_max = np.maximum.reduceat(self._weight, starts)
        # Assume every query matches an entry's most common terms, up to half the threshold in total
        # weight. This avoids scanning their long posting lists when computing block upper bounds.
        self._granted = threshold / 2
        rare_weights = np.where(
            self._share_up_to(terms) <= self._granted, 0, self._weight
        )
        rare_max = np.maximum.reduceat(rare_weights, starts)
        rare_terms, self._rare_block = np.divmod(
            self._block_key[rare_max > 0], self._block_count
        )
        self._rare_max = rare_max[rare_max > 0]
        self._rare_bounds = np.searchsorted(rare_terms, np.arange(len(vocabulary) + 1))

    def search(
        self, words: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query index, entry ID, score) for every hit.

        Query i is `words[starts[i]:stops[i]]`. Duplicate terms within a query count once.
        """
        term_ids = self._vocabulary.get_indexer(words)
        for query_idx, block_id in self._live_blocks(term_ids, starts, stops):
            query_terms = sorted_distinct(
                term_ids[starts[query_idx] : stops[query_idx]]
            )
            for entry_id, score in self._wand(query_terms[query_terms >= 0], block_id):
                yield query_idx, entry_id, score

    def _share_up_to(self, term_ids: np.ndarray) -> np.ndarray:
        """Return each posting's cumulative weight within its entry, most common terms first."""
        order = np.lexsort((-np.bincount(term_ids)[term_ids], self._entry))
        cumulative_weights = (
            pd.Series(self._weight[order]).groupby(self._entry[order]).cumsum()
        )
        return cumulative_weights.to_numpy()[np.argsort(order)]

    def _live_blocks(
        self, term_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the (query index, block ID) pairs whose score upper bound reaches the threshold."""
        block_counts = np.diff(self._rare_bounds, append=self._rare_bounds[-1])
        rare_positions = np.flatnonzero(block_counts[term_ids])
        first = np.searchsorted(rare_positions, starts)
        last = np.searchsorted(rare_positions, stops)
        cumulative_cost = np.append(
            0, np.cumsum(block_counts[term_ids[rare_positions]])
        )
        for batch in slice_by_weight(
            cumulative_cost[last] - cumulative_cost[first], _BOUNDS_PER_STEP
        ):
            query_idx, position_idx = expand_ranges(first[batch], (last - first)[batch])
            pairs = sorted_distinct(
                query_idx << 32 | term_ids[rare_positions[position_idx]]
            )
            query_idx = pairs >> 32
            query_terms = pairs & 0xFFFFFFFF
            pair_idx, slots = expand_ranges(
                self._rare_bounds[query_terms], block_counts[query_terms]
            )
            codes, keys = pd.factorize(
                query_idx[pair_idx] << 32 | self._rare_block[slots]
            )
            candidates = keys[
                np.bincount(codes, self._rare_max[slots]) + self._granted
                >= self._threshold
            ]
            yield from zip(
                ((candidates >> 32) + batch.start).tolist(),
                (candidates & 0xFFFFFFFF).tolist(),
            )

    def _wand(self, term_ids: np.ndarray, block_id: int) -> Iterator[tuple[int, float]]:
        """Run WAND on one block, using its block maxima as per-term upper bounds."""
        keys = term_ids * self._block_count + block_id
        slots = np.searchsorted(self._block_key, keys).clip(
            max=len(self._block_key) - 1
        )
        slots = slots[self._block_key[slots] == keys]
        starts = self._block_bounds[slots]
        ends = self._block_bounds[slots + 1]
        columns = self._entry[starts], starts, ends, self._block_max[slots]
        cursors = list(zip(*(column.tolist() for column in columns)))
        heapify(cursors)
        while cursors:
            leading_cursors, upper_bound, pivot = [], 0.0, -1
            while cursors and (upper_bound < self._threshold or cursors[0][0] == pivot):
                leading_cursors.append(heappop(cursors))
                pivot = leading_cursors[-1][0]
                upper_bound = upper_bound + leading_cursors[-1][3]
            if upper_bound < self._threshold:
                return
            if leading_cursors[0][0] == pivot:
                score = float(
                    self._weight[[cursor[1] for cursor in leading_cursors]].sum()
                )
                if score >= self._threshold:
                    yield pivot, score
                pivot += 1
            for _, position, end, max_weight in leading_cursors:
                while position < end and self._entry[position] < pivot:
                    position += 1
                if position < end:
                    heappush(
                        cursors, (int(self._entry[position]), position, end, max_weight)
                    )
